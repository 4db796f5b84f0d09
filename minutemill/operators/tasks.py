"""Size shuffle partitions by row count, so more data means more tasks rather than larger ones.

Spark sizes partitions by compressed bytes. A stored point takes about ten bytes compressed, but
several hundred in a hash table or sort buffer.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 250_000
# Fewer rows do not justify the overhead of a task, even if a core is idle.
_MIN_TASK_ROWS = 10_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for ``rows`` rows, with at most ``TASK_ROWS`` per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / _MIN_TASK_ROWS)
    )
    return max(ceil(rows / TASK_ROWS), parallelism, 1)


def repartition_by_row_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` so that grouping by ``keys`` uses bounded memory, assuming no hot keys.

    Triggers an eager count, so the input should be materialized or cached.
    """
    return rows.repartition(task_count(rows.sparkSession, rows.count()), *keys)
