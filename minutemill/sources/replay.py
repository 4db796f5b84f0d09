"""Replays an archived table as a feed, to reprocess history with a streaming job."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, percentile_approx, size
from pyspark.sql.types import TimestampType

from minutemill.functions.clock import HOUR, from_epoch_micros, to_micros, tick_number
from minutemill.session import default_settings, stream_partitions
from minutemill.sources.tables import ensure_parallelism
from minutemill.storage.files import SharedFolder

# The watermark cannot advance within a batch, so a job holds a whole batch of additional state.
PART_SPAN = 36 * HOUR
PART_ROWS = 100_000_000
# A task keeps the windows for its partition of a batch in memory, at about 1 KB per log.
PARTITION_ROWS = 750_000
# How often a continuously running job polls for the next batch during a replay.
POLL_PERIOD = timedelta(milliseconds=100)

# Logs compress so well that a default-sized row group would take one task minutes to parse.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "50000"}
# Concurrent writers let a task skip sorting its rows by output partition.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def replay(
    df: DataFrame,
    order_col: str,
    folder: str,
    cuts: Sequence[datetime | int] | None = None,
    shuffled: bool = False,
) -> Iterator[DataFrame]:
    """Publish ``df`` to the Parquet ``folder`` in batches, yielding its stream after each one.

    Batches are ranges of ``order_col``, split just before each of ``cuts`` (by default from
    :func:`time_boundaries` or :func:`size_boundaries`). They are staged in a single scan and each
    is published atomically, so a job that catches up after every batch reads them in order. Set
    ``shuffled`` if ``df`` is already shuffled: checking its partition count would run the shuffle
    a second time.
    """
    if cuts is None:
        is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
        cuts = (
            time_boundaries(df, order_col)
            if is_timestamp
            else size_boundaries(df, order_col)
        )
    spark, replay_id = df.sparkSession, uuid4().hex
    batch_id = size(
        F.filter(array(*map(lit, cuts)), lambda bound: bound <= col(order_col))
    )
    df = df if shuffled else ensure_parallelism(df, order_col)
    # Readers ignore the staging folder because its name starts with an underscore.
    writer = df.withColumn("_part", batch_id).write.options(**_FILE_OPTIONS)
    with default_settings(spark, _WRITE_SETTINGS):
        writer.partitionBy("_part").parquet(f"{folder}/_{replay_id}")
    feed_folder = SharedFolder(spark, folder)
    for index in range(len(cuts) + 1):
        if feed_folder.has(staged_path := f"_{replay_id}/_part={index}"):
            feed_folder.move(staged_path, f"{replay_id}-{index}")
        yield spark.readStream.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )


def time_boundaries(
    df: DataFrame, time_col: str, span: timedelta = PART_SPAN
) -> list[datetime]:
    """Return hour-aligned boundaries that split ``df`` into non-empty batches of at most ``span``.

    A multi-hour batch has at most ``PARTITION_ROWS`` rows per streaming partition.
    """
    max_rows = PARTITION_ROWS * stream_partitions(df.sparkSession)
    starts, batch_rows = [], 0
    for hour, hour_rows in sorted(
        df.groupBy(tick_number(time_col, HOUR)).count().collect()
    ):
        if (
            not starts
            or (hour + 1 - starts[-1]) * HOUR > span
            or batch_rows + hour_rows > max_rows
        ):
            starts.append(hour)
            batch_rows = 0
        batch_rows += hour_rows
    return [from_epoch_micros(hour * to_micros(HOUR)) for hour in starts[1:]]


def size_boundaries(
    df: DataFrame, order_col: str, part_rows: int = PART_ROWS
) -> list[int]:
    """Return boundaries that split ``df`` into two or more batches of up to ``part_rows`` rows."""
    num_batches = max(ceil(df.count() / part_rows), 2)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    return df.agg(percentile_approx(order_col, quantiles, 50 * num_batches)).first()[
        0
    ] or [0]


def split_at(df: DataFrame, order_col: str, cuts: Sequence[Column]) -> list[DataFrame]:
    """Split ``df`` into ranges of the non-null ``order_col``. Each of ``cuts`` starts a new one."""
    range_dfs = []
    for lower, upper in pairwise([None, *cuts, None]):
        range_df = df if lower is None else df.filter(col(order_col) >= lower)
        range_dfs.append(
            range_df if upper is None else range_df.filter(col(order_col) < upper)
        )
    return range_dfs
