"""Message counters: rows of ``hostname``, ``sampled_at`` and the cumulative ``message_total``."""

from collections.abc import Sequence
from datetime import timedelta
from math import exp

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from minutemill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    shift_time,
    tick_number,
)
from minutemill.functions.series import tag_map
from minutemill.operators.ordered import (
    AdjacentValue,
    RunningAggregate,
    with_lookback_columns,
    scan,
)

MESSAGE_COUNT = "messageCount"
UNKNOWN_SOURCE = "unknown"

METER_TICK = 5 * SECOND
_METER_HORIZON = MINUTE
# After 15 minutes a tick's weight decays below 1e-6, so it is dropped.
METER_RETENTION = 15 * MINUTE


def source_name() -> Column:
    """Return the log's shipper name, or ``UNKNOWN_SOURCE`` if it is null or empty."""
    return when(col("shipper") != "", col("shipper")).otherwise(UNKNOWN_SOURCE)


def with_rate(ticks: DataFrame, keys: Sequence[str], tick_index: Column) -> DataFrame:
    """Add ``rate_1m``, the exponentially weighted moving average of ``messages`` per second."""
    decay = METER_TICK / _METER_HORIZON
    lookback_ticks = METER_RETENTION // METER_TICK - 1

    def compute_rate(window: WindowSpec, tick: Column) -> dict[str, Column]:
        # The decay weight factors into one term for the earlier tick and one for the current tick.
        lookback_window = window.rangeBetween(-lookback_ticks, 0)
        weighted_sum = F.sum(col("messages") * F.exp(tick * decay)).over(
            lookback_window
        )
        rate_scale = (1 - exp(-decay)) / METER_TICK.total_seconds()
        return {"rate_1m": weighted_sum * F.exp(-tick * decay) * rate_scale}

    return with_lookback_columns(ticks, keys, tick_index, lookback_ticks, compute_rate)


def sample_counters(events: DataFrame, period: timedelta) -> DataFrame:
    """Sample each source's counter at the end of each active tick; ``messages`` is the delta."""
    tick_end = shift_time(floor_time("arrived_at", period), period)
    ticks = events.groupBy(
        source_name().alias("hostname"), tick_end.alias("sampled_at")
    ).agg(count("*").alias("messages"))
    preceding_sum = {"message_total": RunningAggregate(F.sum, col("messages"))}
    totals = scan(
        ticks, ["hostname"], "sampled_at", tick_number("sampled_at", DAY), preceding_sum
    )
    return totals.withColumn(
        "message_total", zeroifnull("message_total") + col("messages")
    )


def counter_points(counters: DataFrame) -> DataFrame:
    """Convert counters to ``messageCount`` points, ready to be rendered for a sink."""
    return counters.withColumns(
        {
            "measurement": lit(MESSAGE_COUNT),
            "tags": tag_map(["hostname"]),
            "window_start": col("sampled_at"),
            "value_long": col("message_total"),
            "value_double": lit(None).cast("double"),
        }
    )


def _scan_readings(
    readings: DataFrame, **earlier: RunningAggregate | AdjacentValue
) -> DataFrame:
    return scan(
        readings, ["hostname"], "sampled_at", tick_number("sampled_at", HOUR), earlier
    )


def _with_previous_total(samples: DataFrame) -> DataFrame:
    """Deduplicate to the highest reading per counter and timestamp, then add ``previous_total``."""
    readings = samples.groupBy("hostname", "sampled_at").agg(
        F.max("message_total").alias("message_total")
    )
    return _scan_readings(readings, previous_total=AdjacentValue(col("message_total")))


def find_stalls(samples: DataFrame) -> DataFrame:
    """Return readings where a nonzero counter is unchanged; ``stuck_since`` is its last change."""
    total = col("message_total")
    is_unchanged = total.eqNullSafe(col("previous_total"))
    last_change = RunningAggregate(F.max, when(~is_unchanged, col("sampled_at")))
    return (
        _scan_readings(_with_previous_total(samples), stuck_since=last_change)
        .filter(is_unchanged & (total != 0))
        .drop("previous_total")
    )


def throughput(samples: DataFrame) -> DataFrame:
    """Compute messages per counter and minute, treating a decrease as a restart from zero."""
    total = col("message_total")
    previous = col("previous_total")
    is_restart = total < previous
    delta = when(is_restart, total).otherwise(zeroifnull(total - previous))
    return (
        _with_previous_total(samples)
        .groupBy("hostname", floor_time("sampled_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("readings"),
            count_if(is_restart).alias("restarts"),
            F.sum(delta).alias("messages"),
        )
        .withColumn("per_second", col("messages") / MINUTE.total_seconds())
    )
