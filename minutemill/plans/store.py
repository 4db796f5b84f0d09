"""Reading and maintaining the stored metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from minutemill import cdn
from minutemill.analytics import store_health
from minutemill.functions.clock import HOUR, floor_datetime
from minutemill.jobs.compaction import compact_archive
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.changelog import current_points
from minutemill.operators.points import (
    downsample,
    in_time_range,
    is_metric,
    metric_ratio,
    with_date,
)
from minutemill.plans.exports import EXPORT_TIME
from minutemill.sources.stores import ArchiveStore
from minutemill.sources.tables import read_table
from minutemill.spec import Metric
from minutemill.storage.versioned import VersionedTable
from minutemill.storage.workspace import new_folder, write_clustered


def read_metric_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the metric changelog to the current value of every series and minute."""
    revisions = ArchiveStore(spark, data_dir).revisions()
    points = current_points(revisions, cdn.POINT, count("*").alias("revisions"))
    return points.select(*cdn.POINT, *VALUE_COLUMNS, "seq", "revisions")


def select_measurement(
    spark: SparkSession, data_dir: str, metric: Metric = cdn.SERVE_TIME_MEAN
) -> DataFrame:
    """Select one metric from the shared changelog, keeping only the columns it uses."""
    value_column = "value_double" if metric.action == "mean" else "value_long"
    return (
        ArchiveStore(spark, data_dir)
        .live(metric)
        .select(*metric.tags, "window_start", value_column)
    )


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    metric: Metric = cdn.CACHE_RESULT_COUNT,
    start: datetime = datetime(2024, 3, 5, 23, 50, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 6, 23, 45, tzinfo=UTC),
) -> DataFrame:
    """Write live points partitioned by metric and date, then scan one count or sum's time range."""
    points = with_date(
        ArchiveStore(spark, data_dir).live().select(*cdn.POINT, *VALUE_COLUMNS)
    )
    table = write_clustered(
        points, new_folder(spark, "points"), ["measurement", "date"]
    )
    filtered_points = in_time_range(table.filter(is_metric(metric)), start, end)
    return filtered_points.select(*cdn.POINT, "value_long")


def join_metric_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes per request from the stored metrics, by host, origin and minute."""
    points = ArchiveStore(spark, data_dir).live()
    join_keys = [*cdn.BYTES_SUM.tags, "window_start"]
    ratios = metric_ratio(points, cdn.BYTES_SUM, cdn.STATUS_COUNT, join_keys)
    return ratios.toDF(*join_keys, "total_bytes", "requests", "bytes_per_request")


def compact_changelog(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 7, tzinfo=UTC)
) -> DataFrame:
    """Compact the metric changelog into a new directory, retaining tombstones from recent hours."""
    compacted = VersionedTable(spark, new_folder(spark, "compacted"))
    compact_archive(read_table(spark, data_dir, "metric_changelog"), compacted, now)
    return compacted.read()


def downsample_old_metrics(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Downsample finalized counts and sums to hours, keeping recent points at minute resolution."""
    additive_metrics = [
        metric for metric in cdn.STANDARD.metrics if metric.action != "mean"
    ]
    cutoff = floor_datetime(now - cdn.STANDARD.acceptance.max_lateness, HOUR)
    points = downsample(
        ArchiveStore(spark, data_dir).live(*additive_metrics), cdn.SERIES, cutoff
    )
    output_dir = new_folder(spark, "downsampled")
    return write_clustered(with_date(points), output_dir, ["resolution", "date"]).drop(
        "date"
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's hourly series cardinality, for sizing state and sinks."""
    return store_health.series_cardinality(ArchiveStore(spark, data_dir).live())


def revision_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published counts that decreased, which indicates that an aggregator lost its state."""
    count_revisions = ArchiveStore(spark, data_dir).revisions(
        cdn.STATUS_COUNT, cdn.CACHE_RESULT_COUNT
    )
    return store_health.find_count_regressions(count_revisions)


def missed_by_trailing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """List points that were revised after leaving the export lookback and need a backfill."""
    revisions = ArchiveStore(spark, data_dir).revisions(cdn.STATUS_COUNT, cdn.BYTES_SUM)
    return store_health.revised_after_export(
        revisions, cdn.STANDARD.timing.export_lookback
    )
