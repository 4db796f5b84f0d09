"""Counts, sums and means per tag set and tumbling window.

All metrics in a spec share the *point* schema: ``measurement``, ``tags`` (a map),
``window_start``, ``value_long`` and ``value_double``. Means are doubles; counts and sums stay
integers, because a double would lose precision above 2**53.
"""

import zlib
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    when,
)

from minutemill.functions import fields
from minutemill.functions.clock import MINUTE, floor_time, format_interval
from minutemill.functions.literals import typed_literal
from minutemill.spec import Metric

VALUE_COLUMNS = ("value_long", "value_double")
TOTAL_COLUMNS = ("total", "events")


def has_tags(metric: Metric) -> Column:
    """Return whether all of the metric's tags are non-null in a parsed log."""
    return reduce(
        and_, (fields.text(tag).isNotNull() for tag in metric.tags), lit(True)
    )


def declared_series(metric: Metric) -> Column:
    """Build a parsed log's series key: the metric name, then ``,key=value`` for each tag."""
    parts = (
        part for tag in metric.tags for part in (lit(f",{tag}="), fields.text(tag))
    )
    return concat(lit(metric.name), *parts)


def _tag_names(metric: Metric) -> list[str]:
    return list(dict.fromkeys(metric.tags))


def _tag_values(metric: Metric) -> Column:
    return array(*map(fields.text, _tag_names(metric))).cast("array<string>")


def _definition_hash(metric: Metric) -> int:
    """Hash the definition so a metric redefined under the same name does not reuse old state."""
    return zlib.crc32(
        repr((metric.action, metric.measure, _tag_names(metric))).encode()
    )


def _fan_out(
    events: DataFrame,
    metrics: Sequence[Metric],
    series_fn: Callable[[Metric], Column],
    series_type: str,
) -> DataFrame:
    def build_sample(metric: Metric) -> Column:
        amount = lit(1) if metric.measure is None else fields.measure(metric.measure)
        return struct(
            lit(metric.name).alias("measurement"),
            lit(_definition_hash(metric)).cast("long").alias("definition"),
            series_fn(metric).alias("series"),
            when(has_tags(metric), amount).cast("long").alias("amount"),
        )

    samples = array(*map(build_sample, metrics)).cast(
        f"array<struct<measurement string, definition bigint, series {series_type}, amount bigint>>"
    )
    return events.select("*", inline(samples)).filter(col("amount").isNotNull())


def fan_out(events: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Explode each event into one row per metric, with ``measurement``, ``series`` and ``amount``.

    A missing tag or an invalid measure drops the event for that metric only.
    """
    return _fan_out(events, metrics, declared_series, "string").drop("definition")


def _windows(samples: DataFrame, window: timedelta) -> DataFrame:
    return (
        samples.groupBy(
            F.window("event_time", format_interval(window)),
            "measurement",
            "definition",
            "series",
        )
        .agg(F.sum("amount").alias("total"), count("*").alias("events"))
        .select(
            "measurement",
            "series",
            col("window.start").alias("window_start"),
            *TOTAL_COLUMNS,
        )
    )


def _per_metric(
    metrics: Sequence[Metric], names_fn: Callable[[Metric], Sequence[str]]
) -> Column:
    names_by_metric = {metric.name: list(names_fn(metric)) for metric in metrics}
    return typed_literal(names_by_metric, "map<string, array<string>>")[
        col("measurement")
    ]


def point_value_columns(
    metrics: Sequence[Metric], total: Column, events: Column
) -> dict[str, Column]:
    """Compute a point's two value columns from its sum (``total``) and count (``events``)."""
    is_mean = col("measurement").isin(
        [metric.name for metric in metrics if metric.action == "mean"]
    )
    return {
        "value_long": when(~is_mean, total),
        "value_double": when(is_mean, total / events),
    }


def _with_value_columns(totals: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    return totals.withColumns(point_value_columns(metrics, *map(col, TOTAL_COLUMNS)))


def aggregate_points_with_totals(
    events: DataFrame, metrics: Sequence[Metric], window: timedelta = MINUTE
) -> DataFrame:
    """Like :func:`aggregate_points`, but keep ``total`` and ``events`` so means can be merged."""
    samples = _fan_out(events, metrics, _tag_values, "array<string>")
    tags = map_from_arrays(_per_metric(metrics, _tag_names), "series").alias("tags")
    totals = _windows(samples, window).select(
        "measurement", tags, "window_start", *TOTAL_COLUMNS
    )
    return _with_value_columns(totals, metrics)


def aggregate_points(
    events: DataFrame, metrics: Sequence[Metric], window: timedelta = MINUTE
) -> DataFrame:
    """Aggregate a batch or stream into points for all ``metrics``, in one pass and one shuffle.

    The grouping columns are the same for any list of metrics, so a stream keeps its open windows
    when metrics are added or removed between runs.
    """
    return aggregate_points_with_totals(events, metrics, window).drop(*TOTAL_COLUMNS)


def aggregate_series(
    events: DataFrame, metrics: Sequence[Metric], window: timedelta = MINUTE
) -> DataFrame:
    """Like :func:`aggregate_points`, but keyed by the ``series`` string instead of tags."""
    totals = _windows(_fan_out(events, metrics, declared_series, "string"), window)
    return _with_value_columns(totals, metrics).drop(*TOTAL_COLUMNS)


def aggregate_tagged_series(
    events: DataFrame, metrics: Sequence[Metric], window: timedelta = MINUTE
) -> DataFrame:
    """Like :func:`aggregate_series`, but include a ``tags`` map for lookups.

    Series keys are not escaped, so different tag sets can collide; the minimum tag set is kept.
    """
    tag_pairs = transform(
        _per_metric(metrics, lambda metric: metric.tags),
        lambda name: concat(name, lit("="), col("tags")[name]),
    )
    totals = (
        aggregate_points_with_totals(events, metrics, window)
        .withColumn("series", concat_ws(",", "measurement", tag_pairs))
        .groupBy("measurement", "series", "window_start")
        .agg(
            map_from_entries(F.min(map_entries("tags"))).alias("tags"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        )
    )
    return _with_value_columns(totals, metrics).drop(*TOTAL_COLUMNS)


def metric_input_rows(
    df: DataFrame, metric: Metric, window: timedelta = MINUTE
) -> DataFrame:
    """Filter a typed table to the metric's input rows, adding ``window_start`` and ``amount``."""
    amount = lit(1) if metric.measure is None else col(metric.measure)
    is_complete = reduce(
        and_, (col(tag).isNotNull() for tag in metric.tags), amount.isNotNull()
    )
    return df.filter(is_complete).withColumns(
        {
            "window_start": floor_time("event_time", window),
            "amount": amount.cast("long"),
        }
    )


def window_totals(
    df: DataFrame, metric: Metric, window: timedelta = MINUTE
) -> DataFrame:
    """Compute ``total`` and ``events`` per tag set and window. Unlike means, these are additive."""
    return (
        metric_input_rows(df, metric, window)
        .groupBy(*metric.tags, "window_start")
        .agg(F.sum("amount").alias("total"), count("*").alias("events"))
    )


def metric_value(metric: Metric) -> Column:
    """Compute the metric's ``value_double`` or ``value_long`` from ``total`` and ``events``."""
    if metric.action == "mean":
        return (col("total") / col("events")).alias("value_double")
    return col("total").alias("value_long")


def windowed_metric(
    df: DataFrame, metric: Metric, window: timedelta = MINUTE
) -> DataFrame:
    """Aggregate one metric over a typed table with ``event_time``, tag and measure columns."""
    totals = window_totals(df, metric, window)
    return totals.select(*metric.tags, "window_start", metric_value(metric))
