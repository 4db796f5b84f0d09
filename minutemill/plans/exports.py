"""Export stored metrics to the time-series sink and the search index."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, json_tuple, lit, substring_index

from minutemill import cdn
from minutemill.functions.clock import Clock, ReplayClock, format_iso
from minutemill.jobs.exporter import Exporter, Sink
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.enrich import enrich
from minutemill.operators.points import pack_tags
from minutemill.operators.render import LINE_KEY, render, split_invalid_points
from minutemill.session import run_concurrently
from minutemill.sinks.files import write_bulk_files, write_line_files
from minutemill.sinks.remote import (
    dry_run,
    read_journal,
    search_index_sink,
    series_database_sink,
)
from minutemill.sinks.tables import (
    document_table,
    line_table,
    read_documents_with_lines,
)
from minutemill.sources.stores import ArchiveStore
from minutemill.spec import SearchIndex
from minutemill.storage.workspace import materialize, new_folder, write_table

EXPORT_TIME = datetime(2024, 3, 6, 23, 50, 30, tzinfo=UTC)

Period = tuple[datetime, datetime]


def _minute_range(start: int, end: int) -> Period:
    return EXPORT_TIME.replace(minute=start, second=0), EXPORT_TIME.replace(
        minute=end, second=0
    )


TICKS = _minute_range(40, 55)
OUTAGES = {"documents": _minute_range(42, 53), "lines": _minute_range(47, 49)}


@dataclass(frozen=True)
class _OutageSink:
    """Sink wrapper that fails every write while ``clock`` is within the ``outage`` period."""

    sink: Sink
    outage: Period
    clock: Clock

    def write(self, rendered: DataFrame) -> int:
        if self.outage[0] <= self.clock() <= self.outage[1]:
            raise ConnectionRefusedError(f"down until {self.outage[1]}")
        return self.sink.write(rendered)


def _rendered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ArchiveStore(spark, data_dir)
    points = enrich(store.live().drop("written_at"), store.mappings(), cdn.HIERARCHY)
    return render(pack_tags(materialize(points, "snapshot"), cdn.ENRICHED_TAGS))


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored points and write them as gzipped line protocol, split by measurement."""
    rendered = _rendered_snapshot(spark, data_dir)
    write_line_files(rendered, new_folder(spark, "lines"))
    return rendered.select("seq", *LINE_KEY, *VALUE_COLUMNS, "line")


def export_search_documents(
    spark: SparkSession, data_dir: str, index: str = "traffic"
) -> DataFrame:
    """Enrich all stored points and write them as documents in bulk files for ``index``.

    Points with a NaN mean are quarantined in a separate table, along with the reject reason.
    """
    rendered = _rendered_snapshot(spark, data_dir)
    output_dir = new_folder(spark, "documents")
    valid_points, invalid_points = split_invalid_points(rendered)
    run_concurrently(
        spark,
        lambda: write_bulk_files(
            valid_points, f"{output_dir}/bulk", index, SearchIndex.batch_size
        ),
        lambda: write_table(
            invalid_points.select("doc_id", "seq", "reason"), f"{output_dir}/set_aside"
        ),
    )
    timestamp_text = format_iso("window_start").alias("timestamp_text")
    return rendered.select("doc_id", "series", timestamp_text, *VALUE_COLUMNS, "doc")


def export_multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all windows to both sinks from one snapshot, and join each line to its document."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "full-export"))
    Exporter(spark, spec, ArchiveStore(spark, data_dir)).export()
    return read_documents_with_lines(spark, spec).select("doc_id", "line", "doc")


def export_trailing(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the periodic export once, for the minutes before ``now``, and read both sinks."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "trailing-export"))
    Exporter(spark, spec, ArchiveStore(spark, data_dir)).export_trailing(now)
    enriched_tags = json_tuple("doc", "cachegroup", "cdn").alias("cachegroup", "cdn")
    return read_documents_with_lines(spark, spec).select(
        "doc_id", "line", "measurement", "window_start", enriched_tags, "value_long"
    )


def export_backfill(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Backfill the day before ``now`` in hourly chunks, and read both sinks."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "backfill"))
    Exporter(spark, spec, ArchiveStore(spark, data_dir)).backfill(now)
    return read_documents_with_lines(spark, spec).select(
        "doc_id", "chunk_id", "line", "measurement", "window_start", "value_long"
    )


def export_through_sink_outage(
    spark: SparkSession,
    data_dir: str,
    ticks: Period = TICKS,
    outages: Mapping[str, Period] = OUTAGES,
) -> DataFrame:
    """Replay the periodic export with a simulated outage per sink, and read both sinks."""
    spec = cdn.bundled_spec("regional_stack", new_folder(spark, "outage"))
    clock = ReplayClock(ticks[0])
    tables = {
        "documents": document_table(spark, spec),
        "lines": line_table(spark, spec),
    }
    sinks = {
        name: _OutageSink(table, outages[name], clock) for name, table in tables.items()
    }
    exporter = Exporter(spark, spec, ArchiveStore(spark, data_dir, clock), sinks)
    exporter.run(clock, clock.sleep, until=ticks[1])

    def read_sink(name: str, entry_column: str) -> DataFrame:
        id_columns = lit(name).alias("sink"), col(entry_column).alias("entry")
        return tables[name].read().select(*id_columns, "window_start", "value_long")

    return read_sink("documents", "doc_id").unionByName(read_sink("lines", "line_head"))


def send_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full export to both remote sinks, and list the entries of the recorded requests."""
    spec = cdn.bundled_spec("remote_sinks", new_folder(spark, "dry-run"))
    line_transport = dry_run(f"{spec.home}/lines")
    document_transport = dry_run(f"{spec.home}/documents")
    sinks = {
        "lines": series_database_sink(spec.series_database, line_transport),
        "documents": search_index_sink(spec.search_index, document_transport),
    }
    Exporter(spark, spec, ArchiveStore(spark, data_dir), sinks).export()

    text = col("text")
    request_columns = ["request_name", "request_size"]
    value_text = substring_index(substring_index(text, " value=", -1), " ", 1)
    sent_lines = read_journal(spark, line_transport.journal).select(
        lit("lines").alias("sink"),
        text.alias("entry"),
        value_text.cast("long").alias("value_long"),
        *request_columns,
    )
    action, update = (substring_index(text, "\n", count) for count in (1, -1))
    sent_documents = read_journal(spark, document_transport.journal).select(
        lit("documents").alias("sink"),
        get_json_object(action, "$.update._id").alias("entry"),
        get_json_object(update, "$.doc.value").cast("long").alias("value_long"),
        *request_columns,
    )
    return sent_lines.unionByName(sent_documents)
