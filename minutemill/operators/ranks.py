"""Exact order statistics for groups too large for a single task.

Spark's ``percentile`` and ``median`` hold all of a group's values in one buffer. These functions
count each value before the shuffle and derive ranks from the counts, splitting large groups into
blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from minutemill.functions.clock import floor_div
from minutemill.operators.ordered import RunningAggregate, scan_hot_keys
from minutemill.storage.workspace import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per key and distinct finite value, with the ``size`` of the key's group.

    Each value spans the ranks ``first_rank`` to ``last_rank``, 1-based and in ascending order.
    """
    counts = materialize(
        df.groupBy(*keys, value_column).agg(count("*").alias("copies")), "counts"
    )
    running_count = RunningAggregate(F.sum, col("copies"))
    ranked = scan_hot_keys(
        counts, keys, value_column, {"below": running_count}, {"above": running_count}
    )
    last_rank = zeroifnull("below") + col("copies")
    return ranked.select(
        *keys,
        value_column,
        (zeroifnull("below") + 1).alias("first_rank"),
        last_rank.alias("last_rank"),
        (last_rank + zeroifnull("above")).alias("size"),
    )


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Return the value at ``rank``, as an aggregate over the output of :func:`rank_values`."""
    return F.min(
        when(rank.between(col("first_rank"), col("last_rank")), col(value_column))
    )


def percentile_at(value_column: str, percent: int) -> Column:
    """Aggregate :func:`rank_values` output to the nearest-rank percentile (no interpolation)."""
    return value_at_rank(value_column, floor_div(col("size") * percent + 99, 100))


def medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's ``median`` and ``size``, averaging the middle pair for even sizes."""
    lower = value_at_rank(value_column, floor_div(col("size") + 1, 2))
    upper = value_at_rank(value_column, floor_div(col("size") + 2, 2))
    return (
        rank_values(df, keys, value_column)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"), F.max("size").alias("size"))
    )
