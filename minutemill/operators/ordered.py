"""Skew-resistant window functions that spread a key's rows across tasks.

``Window.partitionBy(key)`` sorts a whole key in a single task, which fails when one host or
point holds a large share of the rows. Here a key's rows are split into *blocks*: contiguous ranges
of the sort order, which tasks process independently.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    when,
    xxhash64,
)

from minutemill.functions.clock import (
    DAY,
    floor_div,
    to_micros,
    micros_between,
    tick_number,
)
from minutemill.operators.hot_keys import find_hot_keys

_BLOCKS_PER_TASK = 4
_TICKS_PER_BLOCK = 1440


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value`` that can merge its own partial results: sum, min or max."""

    combine: Callable[[str], Column]
    value: Column

    def of_block(self, name: str, order_col: str, ascending: bool) -> Column:
        return self.combine(name)

    def of_preceding(self, name: str, window: WindowSpec) -> Column:
        return self.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


class AdjacentValue(NamedTuple):
    """The ``value`` of the previous or next row, like ``lag`` or ``lead``."""

    value: Column

    def of_block(self, name: str, order_col: str, ascending: bool) -> Column:
        return max_by(name, order_col) if ascending else min_by(name, order_col)

    def of_preceding(self, name: str, window: WindowSpec) -> Column:
        return lag(name).over(window)


ScanColumns = Mapping[str, RunningAggregate | AdjacentValue]


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    earlier: ScanColumns | None = None,
    later: ScanColumns | None = None,
) -> DataFrame:
    """Add columns computed from the ``earlier`` or ``later`` rows of the same key; null if none.

    ``order_col`` must be non-null, and ``block_id`` must be non-decreasing in that order. Blocks are
    partially aggregated before the shuffle, then combined into one seed row per block, which
    represents all rows outside it. The seed's null ``order_col`` sorts first in both directions.
    """
    return _scan(
        df.withColumn("_block", block_id), keys, order_col, lit(True), earlier, later
    )


def scan_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    earlier: ScanColumns | None = None,
    later: ScanColumns | None = None,
    min_block_rows: int = 10_000,
) -> DataFrame:
    """Like :func:`scan`, for a numeric ``order_col`` with no natural blocks; splits only hot keys."""
    blocks = with_hot_key_blocks(df, keys, order_col, min_block_rows)
    return _scan(blocks, keys, order_col, col("_block").isNotNull(), earlier, later)


def with_hot_key_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, min_block_rows: int
) -> DataFrame:
    """Add ``_block``, which splits hot keys at ``order_col`` quantiles and is null for other keys.

    This affects only partitioning, never results.
    """
    num_blocks = _BLOCKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = find_hot_keys(df, keys, num_blocks, min_block_rows).may_be_hot
    if is_hot is None:
        return df.withColumn("_block", lit(None).cast("double"))
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    quantiles = df.filter(is_hot).approxQuantile(
        order_col, probabilities, 0.25 / num_blocks
    )
    bucketizer = Bucketizer(
        splits=sorted({-inf, 0.0, *quantiles, inf}),
        inputCol=order_col,
        outputCol="_block",
    )
    return bucketizer.transform(df).withColumn("_block", when(is_hot, col("_block")))


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_split: Column,
    earlier: ScanColumns | None,
    later: ScanColumns | None,
) -> DataFrame:
    columns = {**(earlier or {}), **(later or {})}
    is_lookback = {name: name in (earlier or {}) for name in columns}

    def build_window_columns(
        partition_cols: Sequence[str], sort_col: str
    ) -> dict[str, Column]:
        # Lead with a hash: sorting compares a short prefix first, and names often share a prefix.
        window = Window.partitionBy(xxhash64(lit(0), *partition_cols), *partition_cols)
        asc_window = window.orderBy(asc_nulls_first(sort_col))
        desc_window = window.orderBy(desc_nulls_first(sort_col))
        return {
            name: column.of_preceding(
                name, asc_window if is_lookback[name] else desc_window
            )
            for name, column in columns.items()
        }

    inputs = df.withColumns({name: column.value for name, column in columns.items()})
    block_aggs = (
        column.of_block(name, order_col, is_lookback[name]).alias(name)
        for name, column in columns.items()
    )
    seeds = (
        inputs.filter(is_split)
        .groupBy(*keys, "_block")
        .agg(*block_aggs)
        .withColumns(build_window_columns(keys, "_block"))
    )
    return (
        inputs.unionByName(seeds, allowMissingColumns=True)
        .withColumns(build_window_columns([*keys, "_block"], order_col))
        .filter(col(order_col).isNotNull())
        .drop("_block")
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    tick: Column,
    lookback_ticks: int,
    columns_fn: Callable[[WindowSpec, Column], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on at most ``lookback_ticks`` earlier ticks, in one shuffle.

    ``df`` must have at most one row per key and ``tick``. Rows near the end of a block are
    replicated into the next one. ``columns_fn`` receives the window, ordered by tick, and the
    tick's offset from the start of the block.
    """
    block_size = max(_TICKS_PER_BLOCK, 2 * lookback_ticks)
    block_ids = sequence(
        floor_div(tick, block_size), floor_div(tick + lookback_ticks, block_size)
    )
    offset = col("_offset")
    return (
        df.select("*", explode(block_ids).alias("_block"))
        .withColumn("_offset", tick - col("_block") * block_size)
        .withColumns(
            dict(
                columns_fn(Window.partitionBy(*keys, "_block").orderBy(offset), offset)
            )
        )
        .filter(offset >= 0)
        .drop("_block", "_offset")
    )


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: timedelta,
    max_gap: timedelta,
) -> DataFrame:
    """Sessionize ticks at most ``max_gap`` apart, adding the session start as ``started_at``."""

    def mark_session_starts(window: WindowSpec, _: Column) -> dict[str, Column]:
        is_same_session = micros_between(
            lag(time_col).over(window), time_col
        ) <= to_micros(max_gap)
        return {"_opening": when(is_same_session, None).otherwise(col(time_col))}

    marked = with_lookback_columns(
        df, keys, tick_number(time_col, step), max_gap // step, mark_session_starts
    )
    latest_start = {"started_at": RunningAggregate(F.max, col("_opening"))}
    return (
        scan(marked, keys, time_col, tick_number(time_col, DAY), earlier=latest_start)
        .withColumn("started_at", coalesce("_opening", "started_at"))
        .drop("_opening")
    )
