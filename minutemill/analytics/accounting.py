"""Report how many events an aggregator's metrics are missing because of feed lag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.aggregate import aggregate_points_with_totals
from minutemill.operators.events import parse_declared_fields
from minutemill.operators.points import is_metric, unpack_tags
from minutemill.operators.rejects import LAGGING
from minutemill.sources.stores import JobStore
from minutemill.spec import Metric, Spec


def event_counts_by_point(store: JobStore, spec: Spec, metric: Metric) -> DataFrame:
    """Count events per point of ``metric``: ``counted``, ``set_aside`` (rejected for lag), total."""

    def select_event_count(alias: str, points: DataFrame) -> DataFrame:
        return points.select("tags", "window_start", col("events").alias(alias))

    lagging_events = parse_declared_fields(
        store.rejects.read().filter(col("reason") == LAGGING), spec
    )
    rejected = select_event_count(
        "set_aside",
        aggregate_points_with_totals(lagging_events, [metric], spec.timing.window),
    )
    accepted = select_event_count("counted", store.points().filter(is_metric(metric)))
    return (
        unpack_tags(
            accepted.unionByName(rejected, allowMissingColumns=True), metric.tags
        )
        .groupBy(*metric.tags, "window_start")
        .agg(*(sum_or_zero(name).alias(name) for name in ("counted", "set_aside")))
        .withColumn("event_count", col("counted") + col("set_aside"))
    )
