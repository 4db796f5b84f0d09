"""File sinks for downstream tools and jobs. Existing files are never overwritten."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate

from minutemill.functions.line_protocol import escape_newlines
from minutemill.functions.series import bulk_upsert
from minutemill.sources.feed import JSON_FILE_OPTIONS
from minutemill.spec import Folder
from minutemill.storage.files import SharedFolder
from minutemill.storage.versioned import TransactionId


def write_line_files(rendered: DataFrame, output_dir: str) -> None:
    """Write each point's ``line`` as gzip text, partitioned by measurement."""
    lines = rendered.select("measurement", escape_newlines(col("line")).alias("line"))
    lines.write.partitionBy("measurement").text(output_dir, compression="gzip")


def write_bulk_files(
    rendered: DataFrame, output_dir: str, index: str, batch_size: int
) -> None:
    """Write files of at most ``batch_size`` documents, each ready to post as a bulk request."""
    actions = rendered.select(
        bulk_upsert(col("doc_id"), col("doc"), index).alias("action")
    )
    actions.write.option("maxRecordsPerFile", batch_size).text(output_dir)


def write_log_archive(logs: DataFrame, output_dir: str) -> None:
    """Write logs as gzip JSON lines, which a ``Folder`` feed reads back unchanged."""
    logs.write.options(**JSON_FILE_OPTIONS).json(output_dir)


def append_to_feed(logs: DataFrame, feed: Folder, txn_id: TransactionId) -> None:
    """Append a batch of logs to a feed directory exactly once, even if retried after a crash.

    Files are written to a hidden staging directory, which is recorded in a commit marker for
    ``txn_id``, and only then moved into the feed.
    """
    if feed.format == "text":
        # Line breaks in a JSON object can only be whitespace, so they are safe to replace.
        logs = logs.select(translate("payload", "\r\n", "  "))
    feed_dir = SharedFolder(logs.sparkSession, feed.path)
    commit_marker = f"_drafts/{txn_id.writer}-{txn_id.number}"
    if not feed_dir.has(commit_marker):
        staging_dir = f"_drafts/{uuid4().hex}"
        logs.write.format(feed.format).options(**JSON_FILE_OPTIONS).save(
            f"{feed_dir.path}/{staging_dir}"
        )
        feed_dir.publish_text(commit_marker, staging_dir)
    for part_file in feed_dir.matching(f"{feed_dir.read_text(commit_marker)}/part-*"):
        feed_dir.move(part_file, part_file.rpartition("/")[2])
