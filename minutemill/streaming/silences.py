"""A watchdog that detects shippers that stop sending logs while the stream is still active."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import MINUTE, to_micros, micros_between, tick_number
from minutemill.storage.versioned import TransactionId, VersionedTable
from minutemill.storage.workspace import cached
from minutemill.streaming import runner

_SENDER_SCHEMA = "shipper string, last_seen timestamp, message_total bigint"
_REPORT_SCHEMA = (
    "shipper string, last_seen timestamp, resumed_at timestamp, message_total bigint"
)


class SilenceWatchdog:
    """Reports gaps longer than ``timeout`` in each shipper's logs, measured in stream arrival time.

    State is kept in a table with one row per shipper, which allows map-side partial aggregation.
    A stateful operator would instead shuffle all logs from a high-volume shipper to a single task.
    """

    def __init__(
        self, spark: SparkSession, home: str, timeout: timedelta = 30 * MINUTE
    ):
        self.senders = VersionedTable(spark, f"{home}/senders", schema=_SENDER_SCHEMA)
        self.reports = VersionedTable(spark, f"{home}/reports", schema=_REPORT_SCHEMA)
        self._checkpoint = f"{home}/state"
        self._patience = timeout

    def start(self, logs: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Monitor a stream in arrival order, reporting each gap when detected and when it ends."""
        arrivals = logs.select("shipper", "arrived_at")
        return runner.for_each_batch(arrivals, self._watch, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return one row per gap; ``resumed_at`` is null while the gap is ongoing."""
        return (
            self.reports.read()
            .groupBy("shipper", "last_seen")
            .agg(
                F.max("resumed_at").alias("resumed_at"),
                F.max("message_total").alias("message_total"),
            )
        )

    def _watch(self, logs: DataFrame, txn_id: TransactionId) -> None:
        previous_state = self.senders.read()
        activity = logs.select(
            "shipper",
            col("arrived_at").alias("last_seen"),
            lit(1).alias("message_total"),
        ).unionByName(previous_state)
        # A reportable gap cannot fit in a timeout-sized tick, so only its first and last logs matter.
        tick = tick_number("last_seen", self._patience).alias("tick")
        tick_stats = activity.groupBy("shipper", tick).agg(
            F.min("last_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("message_total").alias("messages"),
        )
        with cached(tick_stats):
            # Commit the state last so that a replayed batch sees the same starting state.
            self.reports.append(self._news(tick_stats, previous_state), txn_id)
            self.reports.tidy()
            updated_state = tick_stats.groupBy("shipper").agg(
                F.max("last_seen").alias("last_seen"),
                F.sum("messages").alias("message_total"),
            )
            self.senders.replace(updated_state, txn_id)

    def _news(self, tick_stats: DataFrame, previous_state: DataFrame) -> DataFrame:
        """Return the gaps that ended or first exceeded the timeout in this batch."""

        def is_timed_out_at(time: Column) -> Column:
            return zeroifnull(micros_between("last_seen", time)) > to_micros(
                self._patience
            )

        # Logs with a null shipper advance stream time but do not count as activity for any shipper.
        now, previous_time = (
            df.agg(F.max("last_seen")).scalar() for df in (tick_stats, previous_state)
        )
        shipper_window = Window.partitionBy("shipper").orderBy("tick")
        is_new_gap = (
            col("resumed_at").isNull()
            & is_timed_out_at(now)
            & ~is_timed_out_at(previous_time)
        )
        return (
            tick_stats.dropna(subset="shipper")
            .select(
                "shipper",
                "last_seen",
                lead("first_seen").over(shipper_window).alias("resumed_at"),
                F.sum("messages").over(shipper_window).alias("message_total"),
            )
            .filter(is_timed_out_at(col("resumed_at")) | is_new_gap)
        )
