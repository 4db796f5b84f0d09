"""Sinks that store rendered points in tables, for deployments without a database."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    pmod,
    row_number,
    unix_millis,
    xxhash64,
)

from minutemill.functions.clock import SECOND, tick_number
from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.tasks import task_count
from minutemill.operators.upsert import upsert
from minutemill.spec import Spec
from minutemill.storage.versioned import VersionedTable

_LINE_KEY = ("line_head", "window_start")
# Files are hash-partitioned across tasks, so each task needs several to avoid skew.
_FILES_PER_TASK = 8


class TableSink:
    """Stores ``columns`` of the most recently revised point for each key.

    The table is partitioned by ``partition_interval``, which cannot change after it is created.
    An export rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        columns: Sequence[str],
        partition_interval: timedelta,
    ):
        self._period = f"period_of_{partition_interval // SECOND}s"
        self._table = VersionedTable(spark, path, [self._period])
        self._keys = keys
        self._columns = columns
        self._span = partition_interval

    def write(self, rendered_df: DataFrame) -> int:
        """Upsert the points and return the input row count."""
        df = rendered_df.withColumn(
            self._period, tick_number("window_start", self._span)
        )
        digits = length(unix_millis("window_start").cast("string")).alias("digits")
        counts_df = df.groupBy(self._period, digits).count()
        total_rows, max_rows, has_mixed_lengths = counts_df.agg(
            sum_or_zero("count"), F.max("count"), F.min("digits") < F.max("digits")
        ).first()
        if has_mixed_lengths:
            # IDs concatenate series and timestamp, so timestamps of different lengths can cause
            # ID collisions across partitions.
            df = self._last_revised(df)

        # Rendered rows are wide, so deduplication and the write share one shuffle and one sort.
        num_tasks = task_count(df.sparkSession, total_rows)
        num_files = (
            1
            if num_tasks == 1
            else ceil(_FILES_PER_TASK * num_tasks * max_rows / total_rows)
        )
        partition_cols = [self._period, "_file"]
        df = df.withColumn("_file", pmod(xxhash64(*self._keys), lit(num_files)))
        df = self._last_revised(
            df.repartition(num_tasks, *partition_cols), *partition_cols
        )
        self._table.merge(
            df.select(*self._keys, *self._columns, self._period),
            lambda target_df, updates_df: upsert(
                target_df, updates_df, self._keys
            ).drop("outcome"),
            gathered=True,
        )
        return total_rows

    def read(self) -> DataFrame:
        """Read all rows from the sink's table."""
        return self._table.read().drop(self._period)

    def _last_revised(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        # Sort by hash before key: line heads share long prefixes and are slow to compare.
        key_window = Window.partitionBy(
            *partition_cols, xxhash64(*self._keys), *self._keys
        )
        rank = row_number().over(key_window.orderBy(desc("seq"), desc("line")))
        return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def line_table(spark: SparkSession, spec: Spec) -> TableSink:
    """Return the spec's line table, keyed by line head and time, with backfill chunk IDs."""
    spec.require("line_table")
    columns = ["line", *VALUE_COLUMNS, "chunk_id"]
    return TableSink(
        spark, spec.line_table, _LINE_KEY, columns, spec.timing.table_partition
    )


def document_table(spark: SparkSession, spec: Spec) -> TableSink:
    """Return the spec's search document table, keyed by ID, with main fields also as columns."""
    spec.require("document_table")
    columns = ["measurement", *_LINE_KEY, *VALUE_COLUMNS, "doc"]
    return TableSink(
        spark, spec.document_table, ["doc_id"], columns, spec.timing.table_partition
    )


def read_documents_with_lines(spark: SparkSession, spec: Spec) -> DataFrame:
    """Left-join each stored document to the stored line for the same point."""
    # Lead the join key with the hash so the sort rarely has to compare line heads.
    key_hash = xxhash64(*_LINE_KEY)
    lines_df = (
        line_table(spark, spec)
        .read()
        .drop(*VALUE_COLUMNS)
        .withColumn("_hash", key_hash)
    )
    documents_df = document_table(spark, spec).read().withColumn("_hash", key_hash)
    return documents_df.join(lines_df, ["_hash", *_LINE_KEY], "left").drop("_hash")
