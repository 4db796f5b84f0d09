"""Samples the aggregator's message counter on a timer, so an idle stream is reported as a stall."""

import logging

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import EPOCH, Clock, from_epoch_micros, wall_clock
from minutemill.functions.line_protocol import line_text
from minutemill.operators.counters import counter_points
from minutemill.operators.render import render
from minutemill.sinks.remote import DeliveryConfig, series_database_sink
from minutemill.spec import Spec
from minutemill.storage.workspace import cached
from minutemill.streaming import runner
from minutemill.streaming.tally import MessageCounter

log = logging.getLogger(__name__)

_READING_SCHEMA = """
    hostname string, sampled_at timestamp, message_total bigint, stalled boolean,
    stuck_since timestamp, line string"""


def create_message_counter(spark: SparkSession, spec: Spec) -> MessageCounter:
    """Create the counter of events that the spec's aggregator has ingested from each shipper."""
    return MessageCounter(
        spark, spec.state_folder("messages"), spec.timing.count_period, _READING_SCHEMA
    )


def send_counters(counters: DataFrame, spec: Spec, delivery: DeliveryConfig) -> None:
    """Write counters to the time-series database, if configured. Delivery is best effort."""
    if not spec.series_database:
        return
    try:
        series_database_sink(spec.series_database, delivery).write(
            render(counter_points(counters))
        )
    except PythonException as error:
        # Counts are cumulative, so the next successful write makes up for this one.
        log.warning("message counts were not delivered: %s", error)


class CounterWatchdog:
    """Samples the message counter once per count period, whether or not any data has arrived.

    A reading is stalled if its total is nonzero and unchanged from the previous one. The default
    clock lags by two publish periods, because the counter is only updated when a batch completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: Spec,
        delivery: DeliveryConfig = DeliveryConfig(),
        clock: Clock | None = None,
        hostname: str = "aggregator",
    ):
        self.tally = create_message_counter(spark, spec)
        self._spark = spark
        self._spec = spec
        self._delivery = delivery
        self._clock = clock or wall_clock(2 * spec.timing.publish_period)
        self._hostname = hostname

    def start(self) -> StreamingQuery:
        """Start a query that samples the counter until stopped."""
        checkpoint = self._spec.state_folder("watchdog")
        period = self._spec.timing.count_period
        return runner.run_periodically(
            self._spark, self.take_readings, checkpoint, period
        )

    def take_readings(self) -> None:
        """Append all due readings, send the non-stalled ones, and warn if the latest is stalled."""
        if not (ticks := self.tally.due(self._clock())):
            return
        with cached(self._readings(ticks)) as readings:
            send_counters(readings.filter(~col("stalled")), self._spec, self._delivery)
            self.tally.publish(readings, ticks)
            stalled_since = readings.agg(
                unix_micros(max_by("stuck_since", "sampled_at"))
            ).first()[0]
        if stalled_since is not None:
            log.warning(
                "%s has taken in nothing since %s",
                self._hostname,
                from_epoch_micros(stalled_since),
            )

    def read(self) -> DataFrame:
        """Return all readings recorded so far."""
        return self.tally.readings.read()

    def _readings(self, ticks: range) -> DataFrame:
        last_sampled_at = EPOCH + ticks.start * self._spec.timing.count_period
        last_reading = self.read().filter(col("sampled_at") == last_sampled_at)
        last_active = unix_micros(coalesce("stuck_since", "sampled_at"))
        reported_total, last_active_micros = last_reading.select(
            "message_total", last_active
        ).first() or (0, 0)

        # Subtract the reported total so that late-counted messages are attributed to the first tick.
        adjustment = self._spark.range(1).select(lit(-reported_total).alias("messages"))
        deltas = self.tally.counts.read().unionByName(
            adjustment, allowMissingColumns=True
        )
        deltas = deltas.withColumn("name", lit(self._hostname))
        total = col("message_total") + reported_total
        is_stalled = (col("messages") == 0) & (total != 0)
        stalled_since = coalesce("moved_at", lit(from_epoch_micros(last_active_micros)))
        readings = self.tally.per_tick(deltas, [self._hostname], ticks).select(
            col("name").alias("hostname"),
            col("tick_end").alias("sampled_at"),
            total.alias("message_total"),
            is_stalled.alias("stalled"),
            when(is_stalled, stalled_since).alias("stuck_since"),
        )
        line = line_text(col("line_head"), col("message_total").cast("string"))
        line_unless_stalled = when(~col("stalled"), line).alias("line")
        return render(counter_points(readings)).select(
            *readings.columns, line_unless_stalled
        )
