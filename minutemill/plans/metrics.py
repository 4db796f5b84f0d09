"""Metric computation from raw logs and decoded requests."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, map_filter, map_keys

from minutemill import cdn
from minutemill.functions.series import format_series_key
from minutemill.jobs.incremental import IncrementalMetric
from minutemill.jobs.rebuild import (
    metric_table,
    rebuild,
    log_spec_problems,
    store_points_and_lookups,
)
from minutemill.operators.aggregate import (
    VALUE_COLUMNS,
    aggregate_points,
    aggregate_series,
    aggregate_tagged_series,
    fan_out,
    windowed_metric,
)
from minutemill.operators.changelog import revisions_by_arrival
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.events import filter_valid_events, parse_declared_fields
from minutemill.operators.points import unpack_tags
from minutemill.sinks.files import write_log_archive
from minutemill.sources.replay import split_at
from minutemill.sources.tables import read_logs, read_lookups, read_metrics, read_table
from minutemill.spec import Folder, Spec
from minutemill.storage.workspace import materialize, new_folder, write_table

LOAD_BOUNDARIES = (
    datetime(2024, 2, 28, 23, 45, tzinfo=UTC),
    datetime(2024, 3, 1, 23, 45, tzinfo=UTC),
)


def _read_events(spark: SparkSession, data_dir: str, spec: Spec) -> DataFrame:
    return filter_valid_events(parse_declared_fields(read_logs(spark, data_dir), spec))


def windowed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded requests per minute, status, host and origin."""
    return windowed_metric(
        read_table(spark, data_dir, "edge_requests"), cdn.STATUS_COUNT
    )


def windowed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes of decoded requests per minute, host and origin."""
    return windowed_metric(read_table(spark, data_dir, "edge_requests"), cdn.BYTES_SUM)


def windowed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the serving time of decoded requests per minute, host and origin."""
    return windowed_metric(
        read_table(spark, data_dir, "edge_requests"), cdn.SERVE_TIME_MEAN
    )


def fan_out_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each event to the standard metric series it contributes to, with its amount."""
    spec = cdn.STANDARD.without_lookups()
    samples = fan_out(_read_events(spark, data_dir, spec), spec.metrics)
    return samples.select("seq", "measurement", "series", "event_time", "amount")


def aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all standard metrics directly from the JSON logs in a single pass."""
    spec = cdn.STANDARD.without_lookups()
    points = aggregate_points(_read_events(spark, data_dir, spec), spec.metrics)
    return unpack_tags(points, cdn.TAGS).select(*cdn.POINT, *VALUE_COLUMNS)


def aggregate_declared_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every usable metric in ``metric_specs`` and write the results to one table."""
    spec = Spec(read_metrics(spark, data_dir)).without_lookups()
    log_spec_problems(spec)
    series = aggregate_series(_read_events(spark, data_dir, spec), spec.usable_metrics)
    return write_table(series, new_folder(spark, "declared-metrics"))


def enrich_declared_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the declared metrics and lookups, then enrich each metric with its lookup chain."""
    spec = Spec(read_metrics(spark, data_dir), read_lookups(spark, data_dir))
    log_spec_problems(spec)
    events = materialize(
        _read_events(spark, data_dir, spec).drop("payload", "shipper"), "events"
    )
    output_dir = new_folder(spark, "declared")
    points, mappings = store_points_and_lookups(
        events, spec, output_dir, aggregate_tagged_series
    )
    lookup_tags = map_filter("tags", lambda name, _: ~array_contains("own_tags", name))
    enriched_series = format_series_key(col("series"), lookup_tags).alias(
        "enriched_series"
    )
    enriched = enrich_declared(
        points.withColumn("own_tags", map_keys("tags")), mappings, spec
    )
    return enriched.select(
        "measurement", "series", "window_start", enriched_series, *VALUE_COLUMNS
    )


def rebuild_metrics_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs as gzip JSON and rebuild the enriched standard metrics from those files."""
    output_dir = new_folder(spark, "rebuild")
    archive = Folder(f"{output_dir}/archive", "json")
    table = metric_table(spark, f"{output_dir}/metrics")
    write_log_archive(read_logs(spark, data_dir), archive.path)
    rebuild(spark, cdn.STANDARD, archive, table, f"{output_dir}/run")
    points = unpack_tags(table.read(), cdn.ENRICHED_TAGS)
    return points.select(*cdn.POINT, "cachegroup", "cdn", *VALUE_COLUMNS)


def write_metric_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every revision of the byte sums from archived requests, as a changelog."""
    metric = cdn.BYTES_SUM
    requests = read_table(spark, data_dir, "edge_requests")
    revisions = revisions_by_arrival(
        requests, metric, cdn.STANDARD.timing.publish_period
    )
    return write_table(revisions, f"{new_folder(spark, 'changelogs')}/{metric.name}")


def merge_late_loads(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = LOAD_BOUNDARIES,
    deliveries: Sequence[int] = (0, 1, 1, 2),
) -> DataFrame:
    """Update mean serving times incrementally, one load at a time.

    Requests are split into loads by arrival time at ``cuts``. ``deliveries`` lists the load indices
    in submission order. Merges are idempotent, so a load submitted twice is applied once.
    """
    requests = read_table(spark, data_dir, "edge_requests")
    incremental_metric = IncrementalMetric(
        spark, new_folder(spark, "merged-loads"), cdn.SERVE_TIME_MEAN
    )
    loads = split_at(requests, "arrived_at", [lit(boundary) for boundary in cuts])
    for load_index in deliveries:
        incremental_metric.merge(f"load-{load_index}", loads[load_index])
    return incremental_metric.read().select(
        "phn",
        "shn",
        "window_start",
        col("total").alias("ttms_sum"),
        col("events").alias("ttms_count"),
        "value_double",
        col("loads").cast("int"),
    )
