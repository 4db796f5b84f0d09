"""Log feed readers. All return the columns ``seq``, ``arrived_at``, ``shipper``, ``payload``."""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    least,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from minutemill.spec import Feed, Folder, Topic
from minutemill.storage.files import SharedFolder

# Options that round-trip log rows through JSON files with microsecond precision.
JSON_FILE_OPTIONS = {
    "compression": "gzip",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A feed's `seq` packs a timestamp in microseconds, a source ID and an offset within that source.
SEQ_TYPE = "decimal(38, 0)"
FEED_SCHEMA = f"seq {SEQ_TYPE}, arrived_at timestamp, shipper string, payload string"
SHIPPER_HEADER = "shipper"

_TIME_DIGITS, _PLACE_DIGITS = 16, 22
_OFFSET_DIGITS, _LINE_DIGITS = 17, 13
_FIRST_START = "first_start"


def stream_feed(spark: SparkSession, feed: Feed, state_path: str) -> DataFrame:
    """Read the feed as a stream. ``state_path`` is where the job persists its initial offset."""
    if isinstance(feed, Topic):
        options = {"includeHeaders": "true", **feed.brokers.connection}
        reader = spark.readStream.format("kafka").options(**options)
        return logs_from_records(
            reader.load(subscribe=feed.name, startingOffsets=feed.start)
        )
    SharedFolder(spark, feed.path).create()
    df = _load_files(spark.readStream, feed)
    if feed.start == "latest":
        mtime_micros = unix_micros("_metadata.file_modification_time")
        df = df.filter(mtime_micros > _initial_offset_micros(spark, feed, state_path))
    return _logs_from_files(df, feed)


def read_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read all logs currently in a folder, compressed or not."""
    return _logs_from_files(_load_files(spark.read, folder), folder)


def logs_from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to logs. The shipper comes from a header, falling back to the key.

    Kafka has no ordering across partitions, so ``seq`` orders by timestamp, partition and offset.
    """
    shipper = col("key")
    if "headers" in records_df.columns:
        shipper_headers = F.filter(
            "headers", lambda header: header["key"] == SHIPPER_HEADER
        )
        shipper = coalesce(get(shipper_headers, 0)["value"], shipper)
    seq = _build_seq(col("timestamp"), col("partition"), col("offset"), _OFFSET_DIGITS)
    return records_df.select(
        seq.alias("seq"),
        col("timestamp").alias("arrived_at"),
        shipper.cast("string").alias("shipper"),
        col("value").cast("string").alias("payload"),
    )


def _build_seq(
    timestamp: Column, source_id: Column, offset: Column, offset_digits: int
) -> Column:
    """Pack timestamp, source ID and offset into one decimal. Timestamps are capped in year 2286."""
    epoch_micros = least(unix_micros(timestamp), lit(10**_TIME_DIGITS - 1))
    position = source_id * lit(Decimal(10**offset_digits)) + offset
    return (epoch_micros * lit(Decimal(10**_PLACE_DIGITS)) + position).cast(SEQ_TYPE)


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    schema = "value string" if folder.format == "text" else FEED_SCHEMA
    options = {"recursiveFileLookup": "true", **folder.options}
    return (
        reader.format(folder.format).schema(schema).options(**options).load(folder.path)
    )


def _logs_from_files(df: DataFrame, folder: Folder) -> DataFrame:
    """Convert text lines to logs in line order, using file modification time as arrival time."""
    if folder.format != "text":
        return df
    lines_df = df.select(
        col("_metadata.file_modification_time").alias("arrived_at"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("payload"),
    )
    # A block has no more lines than bytes, so block offset + line number increases across blocks.
    file_id = pmod("file", lit(10 ** (_PLACE_DIGITS - _LINE_DIGITS)))
    seq = _build_seq(
        col("arrived_at"), file_id, col("block") + col("line"), _LINE_DIGITS
    )
    shipper = lit(None).cast("string").alias("shipper")
    return _with_line_numbers(lines_df).select(
        seq.alias("seq"), "arrived_at", shipper, "payload"
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line`` number within each file block. No built-in function does this on a stream."""

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = {}
        for batch in batches:
            block_ids = batch["file"].to_numpy() + batch["block"].to_numpy()
            line_ranges = []
            for run in np.split(block_ids, np.flatnonzero(np.diff(block_ids)) + 1):
                start = line_counts.get(run[0], 0)
                line_counts[run[0]] = start + len(run)
                line_ranges.append(np.arange(start, start + len(run)))
            yield batch.append_column("line", pa.array(np.concatenate(line_ranges)))

    return lines_df.mapInArrow(
        add_line_numbers, lines_df.schema.toNullable().add("line", "long")
    )


def _initial_offset_micros(spark: SparkSession, folder: Folder, state_path: str) -> int:
    """Return the latest file modification time as of the job's first start, in microseconds."""
    state_folder = SharedFolder(spark, state_path)
    if not state_folder.has(_FIRST_START):
        files_df = spark.read.format("binaryFile").load(folder.path)
        max_mtime = files_df.agg(F.max(unix_micros("modificationTime"))).first()[0]
        state_folder.publish_text(_FIRST_START, str(max_mtime or 0))
    return int(state_folder.read_text(_FIRST_START))
