"""Message counts that are updated per micro-batch and sampled at fixed intervals (ticks)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from minutemill.functions.clock import (
    EPOCH,
    floor_div,
    from_epoch_micros,
    to_micros,
    tick_number,
)
from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.storage.versioned import TransactionId, VersionedTable

_COUNT_SCHEMA = "name string, arrived_at timestamp, messages bigint"
_TIMER = "timer"
_TICKS_PER_BLOCK = 10_000


class MessageCounter:
    """Stores message counts per ``name`` and arrival tick, and the readings sampled from them.

    Ticks more than ``lookback`` before the last reading are compacted into one row per name, so
    the counts table stays small however long the job runs. Each table has a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        period: timedelta,
        reading_schema: str,
        lookback: timedelta = timedelta(0),
    ):
        self.counts = VersionedTable(spark, f"{home}/counts", schema=_COUNT_SCHEMA)
        self.readings = VersionedTable(spark, f"{home}/readings", schema=reading_schema)
        self._spark = spark
        self._period = period
        self._remembered = lookback // period
        self._arrival_tick = tick_number("arrived_at", period)

    def add(self, arrivals: DataFrame, txn_id: TransactionId) -> None:
        """Add rows of ``name``, ``arrived_at`` and ``messages``. Idempotent per ``txn_id``."""
        tick = self._arrival_tick
        if (next_tick := self._first_unread()) is not None:
            tick = greatest(tick, lit(next_tick - self._remembered - 1))
        counts = (
            arrivals.unionByName(self.counts.read())
            .groupBy("name", tick.alias("tick"))
            .agg(
                F.max("arrived_at").alias("arrived_at"),
                F.sum("messages").alias("messages"),
            )
        )
        self.counts.replace(counts.drop("tick"), txn_id)

    def totals(self) -> DataFrame:
        """Return the latest arrival time and total ``messages`` for each ``name``."""
        latest = F.max("arrived_at").alias("arrived_at")
        total = F.sum("messages").alias("messages")
        return self.counts.read().groupBy("name").agg(latest, total)

    def last_arrival(self) -> datetime:
        """Return the latest arrival time, or the epoch if nothing has been counted."""
        return from_epoch_micros(
            self.counts.read().agg(F.max(unix_micros("arrived_at"))).first()[0] or 0
        )

    def due(self, now: datetime) -> range:
        """Return the range of completed ticks since the first arrival that have no reading yet."""
        first_tick = self._first_unread()
        if first_tick is None:
            first_tick = self.counts.read().agg(F.min(self._arrival_tick)).first()[0]
        return (
            range(0)
            if first_tick is None
            else range(first_tick, (now - EPOCH) // self._period)
        )

    def per_tick(
        self, counts: DataFrame, names: Sequence[str], ticks: range
    ) -> DataFrame:
        """Return zero-filled ``messages`` per name and ``tick`` for ``ticks`` and their lookback.

        The first tick includes all earlier ``counts``. ``message_total`` is the running total at
        ``tick_end``, and ``moved_at`` is the end of the latest preceding tick that had messages.
        """
        first_tick = ticks.start - self._remembered
        tick = col("tick")
        messages = col("messages")
        tick_spine = self._spark.range(first_tick, ticks.stop).select(
            explode(lit(list(names))).alias("name"), col("id").alias("tick")
        )
        dense_counts = (
            counts.withColumn("tick", greatest(self._arrival_tick, lit(first_tick)))
            .filter(tick < ticks.stop)
            .unionByName(tick_spine, allowMissingColumns=True)
            .groupBy("name", "tick")
            .agg(sum_or_zero(messages).alias("messages"))
            .withColumn(
                "tick_end", timestamp_micros((tick + 1) * to_micros(self._period))
            )
        )
        scan_columns = {
            "message_total": RunningAggregate(F.sum, messages),
            "moved_at": RunningAggregate(F.max, when(messages > 0, col("tick_end"))),
        }
        scanned = scan(
            dense_counts,
            ["name"],
            "tick",
            floor_div(tick, _TICKS_PER_BLOCK),
            scan_columns,
        )
        return scanned.withColumn(
            "message_total", zeroifnull("message_total") + messages
        )

    def publish(self, readings: DataFrame, ticks: range) -> None:
        """Append ``readings`` and mark ``ticks`` as sampled, so they are no longer due."""
        self.readings.append(
            readings, TransactionId(_TIMER, ticks.stop * to_micros(self._period))
        )
        self.readings.tidy()

    def unused_paths(self) -> list[str]:
        """Return the paths the tables no longer need; see :meth:`VersionedTable.unused_paths`."""
        return [*self.counts.unused_paths(), *self.readings.unused_paths()]

    def _first_unread(self) -> int | None:
        sampled_until = self.readings.last_applied(_TIMER)
        return (
            None if sampled_until is None else sampled_until // to_micros(self._period)
        )
