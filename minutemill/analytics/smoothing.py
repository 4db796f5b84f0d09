"""Gap filling and moving averages over stored byte series, for charts and alerts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    timestamp_micros,
    when,
    zeroifnull,
)

from minutemill import cdn
from minutemill.functions.clock import MINUTE, floor_time, to_micros, tick_number
from minutemill.operators.ordered import with_lookback_columns
from minutemill.operators.points import is_metric


def _bytes_per_minute(points: DataFrame, series_cols: list[str]) -> DataFrame:
    return (
        points.filter(is_metric(cdn.BYTES_SUM))
        .groupBy(*series_cols, floor_time("window_start", MINUTE).alias("minute_start"))
        .agg(F.sum("value_long").alias("total_bytes"))
    )


def fill_gaps(points: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Return per-minute byte totals for each series, filling gaps of up to ``max_gap_minutes``.

    A ``filled`` row has the value 0, with the last observation forward-filled in ``carried_value``.
    """
    series_cols = ["phn", "shn"]

    def build_gap_columns(
        window: WindowSpec, minute_index: Column
    ) -> dict[str, Column]:
        gap_minutes = minute_index - lag(minute_index).over(window) - 1
        return {
            "missing": when(gap_minutes <= max_gap_minutes, gap_minutes).otherwise(0),
            "previous_bytes": lag("total_bytes").over(window),
        }

    minute_index = tick_number("minute_start", MINUTE)
    minute_totals = _bytes_per_minute(points, series_cols)
    observed = with_lookback_columns(
        minute_totals, series_cols, minute_index, max_gap_minutes + 1, build_gap_columns
    )
    offset = col("back")
    is_filled = col("back") > 0
    total = col("total_bytes")
    return observed.withColumn("back", explode(sequence(lit(0), "missing"))).select(
        *series_cols,
        timestamp_micros((minute_index - offset) * to_micros(MINUTE)).alias(
            "window_start"
        ),
        is_filled.alias("filled"),
        when(is_filled, 0).otherwise(total).alias("value_long"),
        when(is_filled, col("previous_bytes")).otherwise(total).alias("carried_value"),
    )


def moving_bandwidth(points: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Compute each host's trailing average bits per second and minute-over-minute byte change."""

    def build_rolling_columns(window: WindowSpec, _: Column) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - window_minutes, 0)
        previous_bytes = F.sum("total_bytes").over(window.rangeBetween(-1, -1))
        window_seconds = window_minutes * MINUTE.total_seconds()
        return {
            "change_bytes": col("total_bytes") - zeroifnull(previous_bytes),
            "moving_bps": F.sum("total_bytes").over(trailing_window)
            * 8.0
            / window_seconds,
            "active_minutes": count("*").over(trailing_window).cast("int"),
        }

    minute_index = tick_number("minute_start", MINUTE)
    return with_lookback_columns(
        _bytes_per_minute(points, ["phn"]),
        ["phn"],
        minute_index,
        window_minutes,
        build_rolling_columns,
    )
