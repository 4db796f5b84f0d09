"""Pre-filter job that forwards matching logs from a raw feed to the aggregator's feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import Clock, wall_clock
from minutemill.operators.counters import METER_RETENTION, METER_TICK, with_rate
from minutemill.operators.routing import (
    EXCLUDE,
    INCLUDE,
    forwarding_decisions,
    meter_name,
)
from minutemill.session import run_concurrently
from minutemill.sinks.files import append_to_feed
from minutemill.sinks.topics import publish_logs
from minutemill.sources.feed import FEED_SCHEMA, stream_feed
from minutemill.spec import Folder, Spec, Topic
from minutemill.storage.versioned import TransactionId
from minutemill.storage.workspace import cached
from minutemill.streaming import runner
from minutemill.streaming.tally import MessageCounter

_READING_SCHEMA = (
    "meter string, reported_at timestamp, message_total bigint, rate_1m double"
)


class Forwarder:
    """Forwards logs with their payloads unchanged and tracks throughput for both routes.

    Each log is counted exactly once, by the batch that forwards it. The default meter clock lags by
    two count periods, so a tick's counts are complete by the time they are read.
    """

    def __init__(self, spark: SparkSession, spec: Spec, clock: Clock | None = None):
        spec.require("prefilter", "feed")
        self._state = spec.state_folder("prefilter")
        self.tally = MessageCounter(
            spark, f"{self._state}/meters", METER_TICK, _READING_SCHEMA, METER_RETENTION
        )
        self._spark = spark
        self._spec = spec
        self._clock = clock or wall_clock(2 * spec.timing.count_period)

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start forwarding and counting logs."""
        prefilter = self._spec.prefilter
        logs = stream_feed(self._spark, prefilter.feed, self._state)
        routed_df = forwarding_decisions(logs, prefilter.contains)
        return runner.for_each_batch(
            routed_df, self._forward, f"{self._state}/position", every
        )

    def start_meters(self, every: timedelta = METER_TICK) -> StreamingQuery:
        """Publish meter readings periodically until stopped, even when the feed is idle."""
        return runner.run_periodically(
            self._spark, self.publish_readings, f"{self._state}/timer", every
        )

    def publish_readings(self) -> None:
        """Write each meter's total and rate for every tick completed since the last reading."""
        if not (ticks := self.tally.due(self._clock())):
            return
        counts = self.tally.per_tick(
            self.tally.counts.read(), [INCLUDE, EXCLUDE], ticks
        )
        reported_at = col("tick_end").alias("reported_at")
        readings = (
            with_rate(counts, ["name"], col("tick"))
            .filter((col("tick") >= ticks.start) & (col("message_total") > 0))
            .select(meter_name("name"), reported_at, "message_total", "rate_1m")
        )
        self.tally.publish(readings, ticks)

    def readings(self) -> DataFrame:
        """Return all published readings for the ``processed`` and ``dropped`` meters."""
        return self.tally.readings.read()

    def route_counts(self) -> dict[str, int]:
        """Return the counts of included and excluded logs since the job first started."""
        totals = self.tally.totals().select("name", "messages").collect()
        return {INCLUDE: 0, EXCLUDE: 0} | dict(totals)

    def _forward(self, routed_df: DataFrame, txn_id: TransactionId) -> None:
        counter_cols = (
            col("route").alias("name"),
            "arrived_at",
            lit(1).alias("messages"),
        )
        with cached(routed_df):
            run_concurrently(
                routed_df.sparkSession,
                lambda: self._write(
                    routed_df.filter("forwarded").drop("forwarded"), txn_id
                ),
                lambda: self.tally.add(routed_df.select(*counter_cols), txn_id),
            )

    def _write(self, logs: DataFrame, txn_id: TransactionId) -> None:
        if isinstance(self._spec.feed, Topic):
            publish_logs(logs, self._spec.feed)
        else:
            append_to_feed(logs, self._spec.feed, txn_id)


def read_forwarded(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the logs that a pre-filter wrote to a JSON or Parquet folder, with their ``route``."""
    return (
        spark.read.schema(f"{FEED_SCHEMA}, route string")
        .format(folder.format)
        .load(folder.path)
    )
