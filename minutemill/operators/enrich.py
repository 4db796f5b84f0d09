"""Enrich points with tags from lookups. Unmatched points are kept, and nothing is re-aggregated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, greatest, map_concat, struct, when

from minutemill.functions.clock import HOUR, MINUTE, floor_time, tick_number
from minutemill.functions.literals import typed_literal
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.joins import null_safe_join
from minutemill.operators.lookups import LOOKUP_KEY, PAIR_COLUMNS, lookup_table
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.spec import Lookup, Spec


def enrich(df: DataFrame, mappings: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add a column per lookup by joining on tag columns; one result can be the next join key."""
    for lookup in lookups:
        df = null_safe_join(df, lookup_table(mappings, lookup), [lookup.key])
    return df


def enrich_declared(points: DataFrame, mappings: DataFrame, spec: Spec) -> DataFrame:
    """Extend each point's ``tags`` map using the lookup chain that its metric declares.

    The n-th lookups of all metrics share one join, so the number of joins equals the length of
    the longest chain.
    """
    chains = {metric.name: spec.lookup_chain(metric) for metric in spec.usable_metrics}
    lookup_names = sorted(
        {lookup.name for chain in chains.values() for lookup in chain}
    )
    pairs = mappings.filter(col("lookup_name").isin(lookup_names)).select(*PAIR_COLUMNS)
    tags, value = col("tags"), col("lookup_value")
    for depth in range(max(map(len, chains.values()), default=0)):
        steps_by_metric = {
            name: vars(chain[depth])
            for name, chain in chains.items()
            if depth < len(chain)
        }
        step = typed_literal(steps_by_metric, "map<string, map<string, string>>")[
            col("measurement")
        ]
        join_key = when(tags[step["value"]].isNull(), tags[step["key"]])
        keyed_points = points.withColumns(
            {"lookup_name": step["name"], "lookup_key": join_key}
        )
        enriched_tags = when(
            value.isNotNull(), map_concat(tags, create_map(step["value"], value))
        )
        points = (
            null_safe_join(keyed_points, pairs, LOOKUP_KEY)
            .withColumn("tags", enriched_tags.otherwise(tags))
            .drop(*PAIR_COLUMNS)
        )
    return points


def enrich_as_of(
    points: DataFrame, changelog: DataFrame, lookup: Lookup, window: timedelta = MINUTE
) -> DataFrame:
    """Add the lookup value as of the end of each point's window.

    Uses the row with the highest ``seq`` written before the window end. The changelog and the
    points are reduced to one row per key and window before the join, so a key's timeline grows
    with time but not with traffic.
    """
    join_keys = [lookup.key, "window_start"]
    updates = lookup_table(changelog, lookup, "seq", "written_at").select(
        lookup.key,
        floor_time("written_at", window).alias("window_start"),
        lookup.value,
        "seq",
    )
    timeline = latest_by_key(
        updates.unionByName(points.select(*join_keys), allowMissingColumns=True),
        join_keys,
    )
    version = when(col("seq").isNotNull(), struct("seq", lookup.value))
    as_of_values = scan(
        timeline,
        [lookup.key],
        "window_start",
        tick_number("window_start", HOUR),
        earlier={"before": RunningAggregate(F.max, version)},
    ).select(*join_keys, greatest("before", version)[lookup.value].alias(lookup.value))
    return null_safe_join(points, as_of_values, join_keys)
