"""Filter, reshape and aggregate stored points."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_micros, when

from minutemill.functions.clock import HOUR, floor_time, from_epoch_micros, utc_date
from minutemill.functions.series import tag_map
from minutemill.spec import Metric


def is_metric(*metrics: Metric) -> Column:
    """Return whether a point belongs to one of ``metrics``, by exact name match."""
    return col("measurement").isin([metric.name for metric in metrics])


def total_of(metric: Metric) -> Column:
    """Return a conditional sum of one count or sum metric, null if the metric has no points."""
    return F.sum(when(is_metric(metric), col("value_long")))


def with_date(points: DataFrame) -> DataFrame:
    """Add the ``date`` partition column: the UTC date of the window start."""
    return points.withColumn("date", utc_date("window_start"))


def window_range(points: DataFrame) -> tuple[datetime, datetime] | None:
    """Return the earliest and latest ``window_start``, or None if ``points`` is empty."""
    start_micros = unix_micros("window_start")
    first, last = points.agg(F.min(start_micros), F.max(start_micros)).first()
    return (
        None if first is None else (from_epoch_micros(first), from_epoch_micros(last))
    )


def date_partition_filter(
    start: datetime | None, end: datetime | None
) -> Callable[[Mapping[str, str]], bool]:
    """Return a predicate matching the ``date`` partitions that overlap ``start`` to ``end``."""
    start_date = date.min if start is None else start.astimezone(UTC).date()
    end_date = date.max if end is None else end.astimezone(UTC).date()
    return lambda partition: str(start_date) <= partition["date"] <= str(end_date)


def in_time_range(
    points: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter points by ``window_start``. Both bounds are inclusive and optional.

    Also filters on ``date``, if present, to enable partition pruning.
    """
    has_date_column = "date" in points.columns
    if start is not None:
        points = points.filter(col("window_start") >= start)
        if has_date_column:
            points = points.filter(col("date") >= start.astimezone(UTC).date())
    if end is not None:
        points = points.filter(col("window_start") <= end)
        if has_date_column:
            points = points.filter(col("date") <= end.astimezone(UTC).date())
    return points


def pack_tags(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the individual tag columns with a single ``tags`` map."""
    return points.withColumn("tags", tag_map(columns)).drop(*columns)


def unpack_tags(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the ``tags`` map into one column per name, null where the tag is missing."""
    return points.withColumns({name: col("tags")[name] for name in names}).drop("tags")


def metric_ratio(
    points: DataFrame, numerator: Metric, denominator: Metric, keys: Sequence[str]
) -> DataFrame:
    """Compute ``numerator``, ``denominator`` and their ``ratio`` for each key with a numerator.

    Both totals come from one aggregation, which is equivalent to a left join with a single shuffle.
    """
    return (
        points.filter(is_metric(numerator, denominator))
        .groupBy(*keys)
        .agg(
            total_of(numerator).alias("numerator"),
            total_of(denominator).alias("denominator"),
        )
        .filter(col("numerator").isNotNull())
        .withColumn("ratio", try_divide("numerator", "denominator"))
    )


def downsample(
    points: DataFrame, series_keys: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Roll up counts and sums before the hour-aligned ``cutoff`` to hourly resolution.

    Later points stay at minute resolution.
    """
    is_before_cutoff = col("window_start") < cutoff
    start = when(is_before_cutoff, floor_time("window_start", HOUR)).otherwise(
        col("window_start")
    )
    return points.groupBy(
        *series_keys,
        start.alias("window_start"),
        when(is_before_cutoff, "hour").otherwise("minute").alias("resolution"),
    ).agg(F.sum("value_long").alias("value_long"), count("*").alias("points"))
