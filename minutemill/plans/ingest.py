"""Ingest, route and decode the raw log feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.functions import fields
from minutemill.functions.clock import ReplayClock
from minutemill.jobs.decode import decode_logs
from minutemill.operators.counters import METER_TICK
from minutemill.operators.events import parse_declared_fields, parse_logs, typed_columns
from minutemill.operators.payloads import project_fields
from minutemill.operators.rejects import find_rejects
from minutemill.operators.routing import included_logs, route_logs
from minutemill.sources.feed import read_folder, stream_feed
from minutemill.sources.replay import POLL_PERIOD, replay
from minutemill.sources.tables import log_feed, read_logs, read_table
from minutemill.spec import Folder, Prefilter, Spec
from minutemill.storage.workspace import new_folder, write_table
from minutemill.streaming import runner
from minutemill.streaming.prefilter import Forwarder, read_forwarded

log = logging.getLogger(__name__)


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed unchanged into a landing directory, with exactly-once semantics."""
    base_dir = new_folder(spark, "landing")
    landing = Folder(f"{base_dir}/logs", "parquet")
    logs = stream_feed(spark, log_feed(data_dir), f"{base_dir}/state")
    writer = logs.writeStream.format(landing.format).option("path", landing.path)
    runner.await_all(
        runner.start(spark, writer, f"{base_dir}/state/position", every=None)
    )
    return read_folder(spark, landing).withColumn("seq", col("seq").cast("long"))


def project_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tag fields as strings from every log that is a JSON object."""
    parsed = project_fields(read_logs(spark, data_dir), cdn.ENRICHED_TAGS)
    return parsed.filter(fields.is_object()).select(
        "seq", *typed_columns(cdn.ENRICHED_TAGS)
    )


def extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each log's event time, null if unavailable, and the name of its source field."""
    return parse_logs(read_logs(spark, data_dir)).select(
        "seq", "time_field", "event_time"
    )


def filter_include(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the logs that meet the regional pre-filter's conditions."""
    return included_logs(read_logs(spark, data_dir), cdn.REGIONAL_FILTER)


def tag_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every log as included or excluded, and append the label to its routing tags."""
    routed = route_logs(read_logs(spark, data_dir), cdn.REGIONAL_FILTER)
    return routed.select("seq", "route", "tags")


def write_filtered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the filtered logs as gzipped text lines, for consumers that accept only payloads."""
    base_dir = new_folder(spark, "filtered-lines")
    output_feed = Folder(f"{base_dir}/filtered", "text")
    spec = Spec(
        home=base_dir,
        feed=output_feed,
        prefilter=Prefilter(log_feed(data_dir), cdn.REGIONAL_FILTER),
    )
    runner.await_all(Forwarder(spark, spec).start())
    return spark.read.text(output_feed.path).toDF("payload")


def prefilter_forward_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-filter over the replayed feed, with a restart, and read the forwarded logs."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "prefilter"))
    for _ in replay(
        read_table(spark, data_dir, "raw_logs"), "seq", spec.prefilter.feed.path
    ):
        forwarder = Forwarder(spark, spec)
        runner.await_all(forwarder.start())
    log.info("pre-filter routes: %s", forwarder.route_counts())
    return read_forwarded(spark, spec.feed).select(
        col("seq").cast("long"), "payload", "route"
    )


def stream_prefilter_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-filter and publish its totals and rates for every five seconds of feed time."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "meters"))
    clock = ReplayClock()
    logs = read_table(spark, data_dir, "raw_logs")
    for _ in replay(logs, "arrived_at", spec.prefilter.feed.path):
        forwarder = Forwarder(spark, spec, clock)
        with runner.while_running(forwarder.start(POLL_PERIOD)) as query:
            query.processAllAvailable()
            # Replay chunks are hour-aligned, so none adds logs to the previous chunk's last tick.
            clock.now = forwarder.tally.last_arrival() + METER_TICK
            forwarder.publish_readings()
    return forwarder.readings()


def decode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logs into a typed table partitioned by event date, and quarantine invalid records."""
    logs = read_logs(spark, data_dir)
    output_dir = new_folder(spark, "decoded")
    return decode_logs(
        logs, output_dir, cdn.ENRICHED_TAGS, measures=["b", "ttms"]
    ).events


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logs that fail parse, time, metric or lookup checks to a table partitioned by stage."""
    rejects = find_rejects(
        parse_declared_fields(read_logs(spark, data_dir), cdn.STANDARD), cdn.STANDARD
    )
    return write_table(rejects, new_folder(spark, "rejects"), ["stage"])
