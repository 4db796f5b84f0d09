"""Byte totals per cache group and network, updated incrementally as metrics and lookups change."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    equal_null,
    explode,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from minutemill import cdn
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.enrich import enrich
from minutemill.operators.joins import null_safe_join
from minutemill.operators.lookups import LOOKUP_KEY, PAIR_COLUMNS, lookup_table
from minutemill.operators.points import (
    in_time_range,
    is_metric,
    date_partition_filter,
    window_range,
    with_date,
)
from minutemill.storage.keyed import KeyedTable
from minutemill.storage.versioned import TransactionId
from minutemill.storage.workspace import cached
from minutemill.streaming import runner

_REVISION_COLUMNS = (*cdn.POINT, "value_long", "seq")
_TOTAL_KEY = ("cachegroup", "window_start")
_LOOKUP_SCHEMA = (
    "lookup_name string, lookup_key string, lookup_value string, seq bigint"
)
_TOTAL_SCHEMA = """
    cachegroup string, window_start timestamp, cdn string, total_bytes bigint, hosts bigint,
    date date, seq bigint, written_at timestamp"""


class GroupTotals:
    """Maintains three tables: the latest revisions, the latest lookups and the derived totals.

    Spark cannot join two update streams, so one query reads both changelogs and each micro-batch
    joins the tables. It recomputes and writes only the totals that received a revision, or that
    include or previously included points from a host whose group or network changed.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.points = KeyedTable(
            spark, f"{home}/points", cdn.POINT, ["date"], sort_by=["window_start"]
        )
        self.lookups = KeyedTable(
            spark, f"{home}/lookups", LOOKUP_KEY, schema=_LOOKUP_SCHEMA
        )
        self.totals = KeyedTable(
            spark, f"{home}/totals", _TOTAL_KEY, ["date"], _TOTAL_SCHEMA
        )
        self._checkpoint = f"{home}/state"

    def start(
        self, revisions: DataFrame, pairs: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Consume streams of metric revisions and lookup pairs, interleaved in any order."""
        in_hierarchy = col("lookup_name").isin(
            [lookup.name for lookup in cdn.HIERARCHY]
        )
        changes = (
            revisions.filter(is_metric(cdn.BYTES_SUM))
            .select(*_REVISION_COLUMNS)
            .unionByName(
                pairs.filter(in_hierarchy).select(*PAIR_COLUMNS, "seq"),
                allowMissingColumns=True,
            )
        )
        return runner.for_each_batch(changes, self._apply, self._checkpoint, every)

    def mappings(self) -> DataFrame:
        """Return the current lookup mappings for use by exports."""
        return self.lookups.current().filter(col("lookup_value").isNotNull())

    def read(self) -> DataFrame:
        """Return bytes and host counts per cache group and minute; unmapped hosts group as null."""
        return (
            self.totals.current()
            .dropna(subset="hosts")
            .drop("date", "seq", "written_at")
        )

    def _apply(self, changes: DataFrame, txn_id: TransactionId) -> None:
        with cached(latest_by_key(changes, [*cdn.POINT, *PAIR_COLUMNS])) as latest_df:
            revisions = with_date(
                latest_df.dropna(subset="measurement").select(*_REVISION_COLUMNS)
            )
            pairs = latest_df.dropna(subset="lookup_name").select(*PAIR_COLUMNS, "seq")
            self.points.upsert(revisions, txn_id)
            existing_pairs = self.lookups.read()
            with (
                cached(
                    _host_assignments(pairs.unionByName(existing_pairs))
                ) as assignments,
                cached(
                    _find_moved_hosts(_host_assignments(existing_pairs), assignments)
                ) as moved_hosts,
                cached(
                    self._touched(revisions, assignments, moved_hosts)
                ) as affected_keys,
            ):
                self._refresh_totals(affected_keys, assignments, txn_id)
            # Commit the lookups last so that a replayed batch still detects the moved hosts.
            self.lookups.upsert(pairs, txn_id)

    def _touched(
        self, revisions: DataFrame, assignments: DataFrame, moved_hosts: DataFrame
    ) -> DataFrame:
        """Return the group and window keys to recompute. Scan stored points only if a host moved."""
        affected_keys = null_safe_join(revisions, assignments, ["phn"]).select(
            *_TOTAL_KEY
        )
        if not moved_hosts.isEmpty():
            moved_points = null_safe_join(
                self.points.read(), moved_hosts, ["phn"], "inner"
            )
            affected_keys = affected_keys.union(
                moved_points.select(explode("groups"), "window_start")
            )
        return affected_keys.distinct()

    def _refresh_totals(
        self, affected_keys: DataFrame, assignments: DataFrame, txn_id: TransactionId
    ) -> None:
        """Recompute affected totals, writing a null-valued tombstone for any with no points left."""
        if time_range := window_range(affected_keys):
            existing_df = in_time_range(
                self.points.read(date_partition_filter(*time_range)), *time_range
            )
            points = null_safe_join(
                null_safe_join(existing_df, assignments, ["phn"]),
                affected_keys,
                _TOTAL_KEY,
                "inner",
            )
            totals = with_date(
                null_safe_join(affected_keys, _aggregate_totals(points), _TOTAL_KEY)
            )
            self.totals.upsert(self.totals.as_revisions(totals), txn_id)


def _host_assignments(pairs: DataFrame) -> DataFrame:
    lookups = latest_by_key(pairs, LOOKUP_KEY)
    return enrich(
        lookup_table(lookups, cdn.HOST_GROUP_LOOKUP),
        lookups,
        [cdn.GROUP_NETWORK_LOOKUP],
    )


def _find_moved_hosts(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the hosts whose group or network changed, with their old and new groups."""
    old_df = previous_df.select("phn", struct("cachegroup", "cdn").alias("old"))
    same_group, same_network = (
        equal_null(name, f"old.{name}") for name in ("cachegroup", "cdn")
    )
    moved_hosts = null_safe_join(current_df, old_df, ["phn"]).filter(
        ~(same_group & same_network)
    )
    return moved_hosts.select(
        "phn", array("old.cachegroup", "cachegroup").alias("groups")
    )


def _aggregate_totals(revisions: DataFrame) -> DataFrame:
    return (
        latest_by_key(revisions.drop("date"), [*cdn.POINT, "cachegroup", "cdn"])
        .dropna(subset="value_long")
        .groupBy(*_TOTAL_KEY, "cdn")
        .agg(
            F.sum("value_long").alias("total_bytes"),
            count_distinct("phn").alias("hosts"),
        )
    )
