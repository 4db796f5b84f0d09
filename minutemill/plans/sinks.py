"""Maintenance of previously exported data in the search index and the time-series sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.analytics import reconcile
from minutemill.functions.series import tag_map
from minutemill.jobs.rekey import migrate_index
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.enrich import enrich
from minutemill.operators.points import pack_tags
from minutemill.operators.render import (
    LINE_KEY,
    current_lines,
    malformed_lines,
    points_from_lines,
    render,
)
from minutemill.operators.upsert import upsert
from minutemill.sources.stores import ArchiveStore
from minutemill.sources.tables import read_table
from minutemill.storage.versioned import VersionedTable
from minutemill.storage.workspace import new_folder, write_table

_EXPORTED_METRICS = (cdn.STATUS_COUNT, cdn.BYTES_SUM)
_DOCUMENT_COLUMNS = ("doc_id", *cdn.POINT, "cachegroup", "cdn", *VALUE_COLUMNS)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full export into a new index version, preserving fields absent from the export."""
    store = ArchiveStore(spark, data_dir)
    points = enrich(store.live(), store.mappings(), cdn.HIERARCHY)
    rendered = render(points.withColumn("tags", tag_map(cdn.ENRICHED_TAGS)))
    updates = latest_by_key(
        rendered.select(*_DOCUMENT_COLUMNS, "seq"), ["doc_id"]
    ).drop("seq")
    index = VersionedTable(spark, new_folder(spark, "merged-index"))
    index.replace(
        upsert(read_table(spark, data_dir, "search_documents"), updates, ["doc_id"])
    )
    return index.read().select(*_DOCUMENT_COLUMNS, "note", "outcome")


def upsert_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full export into the stored lines, keyed by line head and timestamp."""
    store = ArchiveStore(spark, data_dir)
    points = enrich(store.live(*_EXPORTED_METRICS), store.mappings(), cdn.HIERARCHY)
    new_lines = render(pack_tags(points, cdn.ENRICHED_TAGS)).select(
        *LINE_KEY, "line", "seq"
    )
    existing_lines = current_lines(read_table(spark, data_dir, "series_lines"))
    merged = upsert(
        existing_lines.select(*LINE_KEY, col("line_text").alias("line")),
        latest_by_key(new_lines, LINE_KEY).drop("seq"),
        LINE_KEY,
    )
    return write_table(merged, new_folder(spark, "merged-lines"))


def import_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse line protocol into a table partitioned by measurement; quarantine malformed lines."""
    output_dir = new_folder(spark, "imported")
    lines = read_table(spark, data_dir, "series_lines")
    write_table(malformed_lines(lines), f"{output_dir}/rejects")
    points = points_from_lines(lines, cdn.ENRICHED_TAGS)
    return write_table(points, f"{output_dir}/points", ["measurement"])


def rekey_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the index to stable IDs, removing the duplicates caused by host moves."""
    documents = read_table(spark, data_dir, "search_documents")
    return migrate_index(documents, new_folder(spark, "rekeyed")).index.select(
        "stable_id", "former_id", "cachegroup", "cdn", *VALUE_COLUMNS, "note", "copies"
    )


def reconcile_index_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every point that differs between the search index and the metric store."""
    documents = read_table(spark, data_dir, "search_documents")
    return reconcile.find_index_mismatches(
        ArchiveStore(spark, data_dir).revisions(), documents
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per metric and hour, that the two sinks hold the same points and values."""
    lines = read_table(spark, data_dir, "series_lines")
    documents = read_table(spark, data_dir, "search_documents")
    return reconcile.sink_agreement(lines, documents, _EXPORTED_METRICS)
