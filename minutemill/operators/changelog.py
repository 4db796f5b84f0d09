"""Changelogs: append-only tables where the row with the highest ``seq`` is a key's current state."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    map_entries,
    map_from_entries,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import MapType

from minutemill.functions.clock import floor_time, shift_time
from minutemill.operators.aggregate import metric_input_rows, metric_value
from minutemill.operators.tasks import repartition_by_row_count
from minutemill.spec import Metric


def latest_by_key(
    changelog: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    few_per_key: bool = False
) -> DataFrame:
    """Return the row with the highest ``seq`` per key, plus ``extra_aggs`` over all the key's rows.

    Aggregating instead of ranking lets each task reduce a hot key before the shuffle. With few
    rows per key, that partial aggregation would fill memory without reducing anything, so set
    ``few_per_key`` to count the rows and repartition them into bounded-size partitions first.
    """
    # Grouping by a map would sort its entries, and the order of tags matters.
    map_cols = [
        key for key in keys if isinstance(changelog.schema[key].dataType, MapType)
    ]
    value_cols = [name for name in changelog.columns if name not in (*keys, "seq")]
    df = changelog.withColumns({key: map_entries(key) for key in map_cols})
    return (
        (repartition_by_row_count(df, keys) if few_per_key else df)
        .groupBy(*keys)
        .agg(
            *(max_by(name, "seq").alias(name) for name in value_cols),
            F.max("seq").alias("seq"),
            *extra_aggs,
        )
        .withColumns({key: map_from_entries(key) for key in map_cols})
    )


def masked_value_columns(metrics: Sequence[Metric]) -> dict[str, Column]:
    """Return both value columns, nulling out the one that the row's metric does not use."""
    is_mean = col("measurement").isin(
        [metric.name for metric in metrics if metric.action == "mean"]
    )
    return {
        "value_long": when(~is_mean, col("value_long")),
        "value_double": when(is_mean, col("value_double")),
    }


def is_tombstone(
    value_long: Column | str = "value_long", value_double: Column | str = "value_double"
) -> Column:
    """Return whether both of a revision's values are null, which marks its point as deleted."""
    return isnull(value_long) & isnull(value_double)


def current_points(
    revisions: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    few_per_key: bool = False
) -> DataFrame:
    """Return the latest revision of each point, excluding deleted points."""
    return latest_by_key(revisions, keys, *extra_aggs, few_per_key=few_per_key).filter(
        ~is_tombstone()
    )


def compact(
    changelog: DataFrame,
    keys: Sequence[str],
    is_deleted: Column,
    tombstone_cutoff: datetime,
    few_per_key: bool = False,
) -> DataFrame:
    """Keep each key's latest row unchanged, retaining recent tombstones for lagging readers."""
    should_retain = ~is_deleted | (col("written_at") >= tombstone_cutoff)
    latest_rows = latest_by_key(changelog, keys, few_per_key=few_per_key)
    return latest_rows.filter(should_retain).select(*changelog.columns)


def revisions_by_arrival(df: DataFrame, metric: Metric, period: timedelta) -> DataFrame:
    """Reconstruct the revisions an aggregator publishing once per ``period`` would emit for ``df``.

    Rows are pre-aggregated by point and period, so even a hot point's window partition holds
    only one row for each period in which it was revised.
    """
    point_keys = [*metric.tags, "window_start"]
    running_window = Window.partitionBy(*point_keys).orderBy("published_at")
    return (
        metric_input_rows(df, metric)
        .groupBy(
            *point_keys,
            shift_time(floor_time("arrived_at", period), period).alias("published_at"),
        )
        .agg(F.sum("amount").alias("total"), count("*").alias("events"))
        .withColumns(
            {
                "revision": row_number().over(running_window),
                "total": F.sum("total").over(running_window),
                "events": F.sum("events").over(running_window),
            }
        )
        .select(*point_keys, "revision", "published_at", metric_value(metric))
    )
