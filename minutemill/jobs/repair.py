"""Recovers events quarantined only for arriving late or using the wrong timestamp unit."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
    zeroifnull,
)

from minutemill.functions import fields
from minutemill.functions.clock import DAY, to_micros
from minutemill.operators.aggregate import (
    TOTAL_COLUMNS,
    point_value_columns,
    aggregate_points_with_totals,
)
from minutemill.operators.changelog import is_tombstone
from minutemill.operators.events import parse_declared_fields, parse_logs
from minutemill.operators.points import window_range, with_date
from minutemill.operators.tasks import repartition_by_row_count
from minutemill.sources.feed import SEQ_TYPE
from minutemill.sources.stores import POINT_KEY, JobStore
from minutemill.spec import UNIT_MICROS, Spec
from minutemill.storage.versioned import VersionedTable
from minutemill.storage.workspace import cached

_RECOVERED_SCHEMA = f"seq {SEQ_TYPE}, payload string, recovered_time timestamp"


@dataclass(frozen=True)
class RepairRule:
    """Criteria for recovering a quarantined log.

    Its event time, or failing that its epoch field interpreted in one of ``units``, must be at most
    ``horizon`` before its arrival time and at most the spec's ``max_lead`` after it.
    """

    horizon: timedelta = 7 * DAY
    units: tuple[str, ...] = ("s", "us")


class Repair:
    """Corrects an aggregator's metrics from its quarantined logs, without replaying the feed.

    Each revision stores the aggregator's ``total`` and ``events`` separately from the ``recovered``
    event count. This makes repairs idempotent: a point is republished only if that count is stale,
    for example after a crash or after the aggregator has revised an open window. Both jobs assign
    revision numbers the same way, so run a repair only while the aggregator is stopped.
    """

    def __init__(
        self, spark: SparkSession, spec: Spec, rule: RepairRule = RepairRule()
    ):
        spec.validated().require("home")
        self.store = JobStore(spark, spec.home)
        self.recovered = VersionedTable(
            spark, f"{spec.home}/recovered", schema=_RECOVERED_SCHEMA
        )
        self._spec = spec.without_lookups()
        self._rule = rule

    def run(self) -> None:
        """Record the recoverable logs, then publish revisions of the affected points."""
        self.recovered.append(self._recoverable())
        self.recovered.tidy()
        spec = self._spec
        events = parse_declared_fields(self.recovered.read(), spec)
        events = events.withColumn("event_time", col("recovered_time"))
        with cached(
            aggregate_points_with_totals(events, spec.metrics, spec.timing.window)
        ) as deltas:
            if window_bounds := window_range(deltas):
                changelog = self.store.metric_changelog
                corrected = self._corrected(
                    deltas, self.store.revisions(*window_bounds)
                )
                changelog.upsert(changelog.as_revisions(with_date(corrected)))

    def quarantined(self) -> DataFrame:
        """Return the rejects for logs that have not been recovered."""
        return self.store.rejects.read().join(self.recovered.read(), "seq", "left_anti")

    def _recoverable(self) -> DataFrame:
        time_rule = self._spec.time_rule
        arrival = unix_micros("arrived_at")
        epoch = fields.measure(time_rule.epoch_field)
        candidates = [unix_micros("event_time")]
        candidates += [
            try_multiply(epoch, lit(UNIT_MICROS[unit])) for unit in self._rule.units
        ]
        earliest = arrival - to_micros(self._rule.horizon)
        latest = arrival + to_micros(self._spec.acceptance.max_lead)
        first_valid_ts = coalesce(
            *(when(ts.between(earliest, latest), ts) for ts in candidates)
        )

        time_rejects = self.quarantined().filter(col("stage") == "time")
        return (
            parse_logs(time_rejects, measures=[time_rule.epoch_field], rule=time_rule)
            .select(
                "seq",
                "payload",
                timestamp_micros(first_valid_ts).alias("recovered_time"),
            )
            .dropna(subset="recovered_time")
        )

    def _corrected(self, deltas: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply ``deltas`` to the latest ``revisions``, deduplicating and merging in one aggregation."""
        removed = is_tombstone().alias("removed")
        delta_totals = deltas.select(*POINT_KEY, *TOTAL_COLUMNS).toDF(
            *POINT_KEY, "added", "recovered"
        )
        stored = revisions.select(
            *POINT_KEY, "seq", *TOTAL_COLUMNS, col("recovered").alias("known"), removed
        )
        combined = stored.unionByName(delta_totals, allowMissingColumns=True)
        is_live = ~max_by("removed", "seq")
        latest = (
            when(is_live, max_by(name, "seq")).alias(name)
            for name in (*TOTAL_COLUMNS, "known")
        )
        total = zeroifnull("total") + col("added")
        event_count = zeroifnull("events") + col("recovered")
        return (
            repartition_by_row_count(
                combined.withColumn("tags", map_entries("tags")), POINT_KEY
            )
            .groupBy(*POINT_KEY)
            .agg(*(F.max(name).alias(name) for name in ("added", "recovered")), *latest)
            .filter(col("recovered").isNotNull())
            .filter(~col("recovered").eqNullSafe(col("known")))
            .withColumns(point_value_columns(self._spec.metrics, total, event_count))
            .withColumn("tags", map_from_entries("tags"))
            .drop("added", "known")
        )
