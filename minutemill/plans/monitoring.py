"""Monitoring queries for the log feed and the jobs that consume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.analytics import feed_health
from minutemill.functions.line_protocol import line_text
from minutemill.operators import counters
from minutemill.operators.events import filter_valid_events, parse_logs
from minutemill.operators.render import render
from minutemill.sinks.files import write_line_files
from minutemill.sources.tables import read_logs, read_lookups, read_metrics, read_table
from minutemill.spec import Spec
from minutemill.storage.workspace import materialize, new_folder


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's cumulative message count every ten seconds, in line protocol."""
    events = filter_valid_events(parse_logs(read_logs(spark, data_dir)))
    samples = materialize(
        counters.sample_counters(events, cdn.STANDARD.timing.count_period)
    )
    rendered = render(counters.counter_points(samples))
    write_line_files(rendered, new_folder(spark, "message-counts"))
    return rendered.select(
        "hostname",
        col("sampled_at").alias("sample_time"),
        "messages",
        "message_total",
        line_text(col("line_head"), col("message_total").cast("string")).alias("line"),
    )


def detect_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample at which an aggregator's message counter had stalled."""
    return counters.find_stalls(read_table(spark, data_dir, "counter_samples"))


def counter_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the aggregators' cumulative counters to messages per minute, handling restarts."""
    return counters.throughput(read_table(spark, data_dir, "counter_samples"))


def route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute rates of logs processed and dropped by the regional pre-filter."""
    return feed_health.route_rates(read_logs(spark, data_dir), cdn.REGIONAL_FILTER)


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shipper's event lateness against the export lookback and retention period."""
    return feed_health.lateness_profile(read_logs(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each day's logs, as a reference for writing specs."""
    return feed_health.field_profile(read_logs(spark, data_dir))


def spec_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the coverage of the declared metrics against the logs before deployment."""
    spec = Spec(read_metrics(spark, data_dir), read_lookups(spark, data_dir))
    return feed_health.spec_coverage(read_logs(spark, data_dir), spec)


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each shipper's duplicate logs inflate the counts and byte sums."""
    return feed_health.resend_audit(read_logs(spark, data_dir))
