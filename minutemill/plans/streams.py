"""The streaming jobs, run over archived tables.

Tables are replayed in batches of bounded size. Unless a query says otherwise, the job is stopped
and resumed between batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.functions.clock import MINUTE, ReplayClock
from minutemill.jobs.compaction import compact_store
from minutemill.jobs.exporter import Exporter
from minutemill.jobs.repair import Repair, RepairRule
from minutemill.jobs.stack import catch_up
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.joins import null_safe_join
from minutemill.operators.points import unpack_tags
from minutemill.operators.render import render
from minutemill.sinks.remote import dry_run
from minutemill.sinks.tables import read_documents_with_lines
from minutemill.sources.replay import POLL_PERIOD, replay
from minutemill.sources.stores import JobStore
from minutemill.sources.tables import read_table
from minutemill.spec import Metric, SeriesDatabase, Timing
from minutemill.storage.workspace import new_folder
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.deduplicated import DeduplicatedMetric
from minutemill.streaming.group_totals import GroupTotals
from minutemill.streaming.index_sync import IndexSync
from minutemill.streaming.runner import await_all, backlog_settings, while_running
from minutemill.streaming.silences import SilenceWatchdog
from minutemill.streaming.value_changes import ValueChanges
from minutemill.streaming.watchdog import CounterWatchdog
from minutemill.streaming.windows import (
    FinalizedMinuteWindows,
    UpdatableMinuteWindows,
    SlidingErrorRate,
)

COMPACTION_TIMES = (
    datetime(2024, 3, 4, 23, 45, tzinfo=UTC),
    datetime(2024, 3, 5, 23, 45, tzinfo=UTC),
)


def aggregate_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregator over the feed and return the latest revision of every standard point."""
    spec = cdn.bundled_spec("all_traffic", new_folder(spark, "aggregator"))
    for _ in replay(
        read_table(spark, data_dir, "raw_logs"), "arrived_at", spec.feed.path
    ):
        Aggregator(spark, spec).catch_up()
    return unpack_tags(JobStore(spark, spec.home).points(), cdn.TAGS).select(
        *cdn.POINT, *VALUE_COLUMNS
    )


def stream_tumbling_update(
    spark: SparkSession, data_dir: str, window: timedelta = 5 * MINUTE
) -> DataFrame:
    """Sum bytes per cache group in tumbling windows of any size, updating them while open."""
    metric = Metric("group_bytes", "sum", "b", ("cachegroup",))
    spec = cdn.bundled_spec("all_traffic", new_folder(spark, "tumbling"))
    spec = replace(spec, metrics=(metric,), lookups=(), timing=Timing(window=window))
    for _ in replay(
        read_table(spark, data_dir, "raw_logs"), "arrived_at", spec.feed.path
    ):
        Aggregator(spark, spec).catch_up()
    points = unpack_tags(JobStore(spark, spec.home).points(), metric.tags)
    return points.select(*metric.tags, "window_start", "value_long")


def restart_with_added_metric(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = datetime(2024, 3, 5, 23, 45, 30, tzinfo=UTC),
) -> DataFrame:
    """Aggregate status counts, stop at ``restart_at`` and resume with byte sums added."""
    spec = cdn.bundled_spec("all_traffic", new_folder(spark, "added-metric"))
    metrics_per_run = [(cdn.STATUS_COUNT,), (cdn.STATUS_COUNT, cdn.BYTES_SUM)]
    logs = read_table(spark, data_dir, "raw_logs")
    batches = replay(logs, "arrived_at", spec.feed.path, cuts=[restart_at])
    for _, metrics in zip(batches, metrics_per_run, strict=True):
        Aggregator(spark, replace(spec, metrics=metrics)).catch_up()
    tags = cdn.STATUS_COUNT.tags
    points = unpack_tags(JobStore(spark, spec.home).points(), tags)
    return points.select("measurement", *tags, "window_start", "value_long")


def logs_to_sinks_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional stack from raw logs to both sinks, and read back the exported data."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "stack"))
    logs = read_table(spark, data_dir, "raw_logs")
    for _ in replay(logs, "arrived_at", spec.prefilter.feed.path):
        catch_up(spark, spec)
    Exporter(spark, spec, JobStore(spark, spec.home)).export()
    exported = read_documents_with_lines(spark, spec)
    return exported.select(
        "doc_id", "line", "measurement", "window_start", "value_long"
    )


def export_after_compaction(
    spark: SparkSession,
    data_dir: str,
    compactions: Sequence[datetime] = COMPACTION_TIMES,
) -> DataFrame:
    """Compact the changelogs while the aggregator keeps running, then export all windows.

    ``compacted_value`` is a point's value as of the last compaction.
    """
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "compacted"))
    spec = replace(spec, feed=spec.prefilter.feed, prefilter=None)
    aggregator = Aggregator(spark, spec)
    logs = read_table(spark, data_dir, "raw_logs")
    store = aggregator.store
    batches = replay(logs, "arrived_at", spec.feed.path, compactions)
    compacted = store.points()
    with backlog_settings(spark), while_running(aggregator.start(POLL_PERIOD)) as query:
        for _, compaction_time in zip(batches, [*compactions, None], strict=True):
            query.processAllAvailable()
            if compaction_time is not None:
                compact_store(store, compaction_time)
                compacted = store.points()
    Exporter(spark, spec, store).export()

    join_keys = ["doc_id", "line_head"]
    compacted_values = render(enrich_declared(compacted, store.mappings(), spec))
    compacted_values = compacted_values.select(
        *join_keys, col("value_long").alias("compacted_value")
    )
    exported = null_safe_join(
        read_documents_with_lines(spark, spec), compacted_values, join_keys
    )
    return exported.select(
        "doc_id", "line", "measurement", "window_start", "value_long", "compacted_value"
    )


def repair_metrics_from_rejects(
    spark: SparkSession, data_dir: str, rule: RepairRule = RepairRule()
) -> DataFrame:
    """Run the aggregator, recover logs quarantined for their timestamps and list revised points."""
    spec = cdn.bundled_spec("all_traffic", new_folder(spark, "repair"))
    for _ in replay(
        read_table(spark, data_dir, "raw_logs"), "arrived_at", spec.feed.path
    ):
        Aggregator(spark, spec).catch_up()
    Repair(spark, spec, rule).run()
    repaired = JobStore(spark, spec.home).points().filter(col("recovered") > 0)
    return unpack_tags(repaired, cdn.TAGS).select(
        *cdn.POINT, "recovered", *VALUE_COLUMNS
    )


def stream_counter_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the running aggregator's counter every ten seconds of feed time.

    Sampling ends a minute after the last arrival. Writes to the time-series database are a dry run.
    """
    spec, clock = (
        cdn.bundled_spec("all_traffic", new_folder(spark, "watchdog")),
        ReplayClock(),
    )
    spec = replace(
        spec, series_database=SeriesDatabase("http://series.example:8086", "traffic")
    )
    delivery = dry_run(f"{spec.home}/sent")

    def resume_and_sample(idle_for: timedelta) -> CounterWatchdog:
        watchdog = CounterWatchdog(spark, spec, delivery, clock)
        aggregator = Aggregator(spark, spec, delivery)
        with backlog_settings(spark), while_running(
            aggregator.start(POLL_PERIOD)
        ) as query:
            query.processAllAvailable()
            clock.now = watchdog.tally.last_arrival() + idle_for
            watchdog.take_readings()
        return watchdog

    for _ in replay(
        read_table(spark, data_dir, "raw_logs"), "arrived_at", spec.feed.path
    ):
        resume_and_sample(idle_for=timedelta(0))
    return resume_and_sample(idle_for=MINUTE).read().drop("hostname")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update minute windows with requests up to a day late, and quarantine those out of range."""
    home = new_folder(spark, "late-data")
    job = UpdatableMinuteWindows(spark, home)
    for stream in _replay_requests(spark, data_dir, home, "phn", "shn", "b"):
        await_all(job.start(stream))
    return job.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each origin's minute window once, when it is finalized."""
    home = new_folder(spark, "closed-windows")
    job = FinalizedMinuteWindows(spark, home)
    for stream in _replay_requests(spark, data_dir, home, "shn", "b"):
        await_all(job.start(stream))
    return job.read()


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each CDN's server error rate over a five-minute sliding window, with an alert flag."""
    home = new_folder(spark, "error-rate")
    job = SlidingErrorRate(spark, home)
    for stream in _replay_requests(spark, data_dir, home, "cdn", "pssc"):
        await_all(job.start(stream))
    return job.read()


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts, deduplicating logs that the feed redelivers."""
    home = new_folder(spark, "deduplicated")
    job = DeduplicatedMetric(spark, home, cdn.STATUS_COUNT)
    logs = read_table(spark, data_dir, "raw_logs").drop("shipper")
    for stream in replay(logs, "arrived_at", f"{home}/feed"):
        await_all(job.start(stream))
    return job.read()


def stream_shipper_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shippers that sent no logs for over 30 minutes, and when they resumed."""
    home = new_folder(spark, "silences")
    job = SilenceWatchdog(spark, home)
    logs = read_table(spark, data_dir, "raw_logs").select("arrived_at", "shipper")
    for stream in replay(logs, "arrived_at", f"{home}/feed"):
        await_all(job.start(stream))
    return job.read()


def stream_host_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each change of a host's cache group, flagging those caused by stale events."""
    home = new_folder(spark, "host-moves")
    job = ValueChanges(spark, home, cdn.HOST_GROUP_LOOKUP)
    logs = read_table(spark, data_dir, "raw_logs").select("seq", "payload")
    for stream in replay(logs, "seq", f"{home}/feed"):
        await_all(job.start(stream))
    return job.changes.read().select(
        "seq",
        col("lookup_key").alias("phn"),
        col("lookup_value").alias("cachegroup"),
        col("previous_value").alias("previous_group"),
        "event_time",
        "out_of_date",
    )


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the metric changelog to a search index with stable IDs, batch by batch."""
    home = new_folder(spark, "index-sync")
    job = IndexSync(spark, home)
    for stream in replay(
        read_table(spark, data_dir, "metric_changelog"), "seq", f"{home}/feed"
    ):
        await_all(job.start(stream))
    return job.read().select(
        "stable_id", "seq", "measurement", "window_start", *VALUE_COLUMNS
    )


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update bytes per cache group from metric and lookup changelogs, reassigning moved hosts."""
    home = new_folder(spark, "group-totals")
    job = GroupTotals(spark, home)
    feeds = (
        replay(read_table(spark, data_dir, table_name), "seq", f"{home}/{table_name}")
        for table_name in ("metric_changelog", "lookup_changelog")
    )
    streams = (None, None)
    for batches in zip_longest(*feeds):
        streams = [
            stream if batch is None else batch
            for stream, batch in zip(streams, batches)
        ]
        await_all(job.start(*streams))
    return job.read()


def _replay_requests(
    spark: SparkSession, data_dir: str, home: str, *columns: str
) -> Iterator[DataFrame]:
    requests = read_table(spark, data_dir, "edge_requests")
    projected = requests.select("request_id", "arrived_at", "event_time", *columns)
    return replay(projected, "arrived_at", f"{home}/feed")
