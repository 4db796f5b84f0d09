"""Test block-partitioned window operators against pure Python reference implementations."""

import random
import statistics
from itertools import groupby
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from minutemill.functions.clock import MINUTE, floor_div
from minutemill.operators.ordered import (
    AdjacentValue,
    RunningAggregate,
    with_lookback_columns,
    scan,
    scan_hot_keys,
    with_session_start,
    with_hot_key_blocks,
)
from minutemill.operators.ranks import medians, percentile_at, rank_values
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    collect_sorted_rows,
)

SCHEMA = "key string, position bigint, value bigint"


def generate_skewed_rows(count: int = 1500) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{i}" for i in range(60)]
    positions = rng.sample(range(-5000, 5000), count)
    values = [None, *range(-3, 9)]
    return [(rng.choice(keys), position, rng.choice(values)) for position in positions]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def compute_reference_scan(rows: list[tuple]) -> list[tuple]:
    expected = []
    for group in group_by_key(rows):
        values = [None, *(value for _, _, value in group), None]
        for index, row in enumerate(group, start=1):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            preceding_sum = sum(preceding) if preceding else None
            following_max = max(following, default=None)
            expected.append(
                (
                    *row,
                    values[index - 1],
                    preceding_sum,
                    values[index + 1],
                    following_max,
                )
            )
    return expected


@pytest.mark.parametrize("cutting", ["every row", "ranges", "hot keys"])
def test_scan_is_independent_of_block_partitioning(spark, cutting):
    df = create_df(spark, SCHEMA, generate_skewed_rows())
    value = col("value")
    preceding = {
        "previous": AdjacentValue(value),
        "total": RunningAggregate(F.sum, value),
    }
    following = {"next": AdjacentValue(value), "peak": RunningAggregate(F.max, value)}

    if cutting == "hot keys":
        result_df = scan_hot_keys(
            df, ["key"], "position", preceding, following, min_block_rows=10
        )
    else:
        block = floor_div(col("position"), 1 if cutting == "every row" else 700)
        result_df = scan(df, ["key"], "position", block, preceding, following)

    assert_same_rows(
        collect_sorted_rows(result_df), compute_reference_scan(generate_skewed_rows())
    )


def test_only_hot_keys_are_split_into_small_blocks(spark):
    blocks_df = with_hot_key_blocks(
        create_df(spark, SCHEMA, generate_skewed_rows()), ["key"], "position", 10
    )
    block_sizes = collect_sorted_rows(blocks_df.groupBy("key", "_block").count())

    assert max(size for _, _, size in block_sizes) < 1500 / 16
    assert sum(block is None for _, block, _ in block_sizes) > 50


def test_lookback_window_spans_block_boundaries(spark):
    rows = [
        (key, position, value or 0) for key, position, value in generate_skewed_rows()
    ]

    def build_rolling_sum(window, _):
        return {"recent": F.sum("value").over(window.rangeBetween(-100, 0))}

    result_df = with_lookback_columns(
        create_df(spark, SCHEMA, rows), ["key"], col("position"), 100, build_rolling_sum
    )

    expected = [
        (
            *row,
            sum(value for _, position, value in group if 0 <= row[1] - position <= 100),
        )
        for group in group_by_key(rows)
        for row in group
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_session_can_span_multiple_days(spark):
    minutes = [*range(0, 4000, 5), 4001, 4006]
    events_df = create_df(
        spark, "time timestamp", [(make_timestamp(minute),) for minute in minutes]
    )

    sessions_df = with_session_start(events_df, [], "time", MINUTE, 5 * MINUTE)

    assert collect_sorted_rows(sessions_df.groupBy("started_at").count()) == [
        (make_timestamp(0), 800),
        (make_timestamp(4001), 2),
    ]


def test_percentiles_and_medians_are_exact(spark):
    rng = random.Random(5)
    rows = [(key, round(rng.gauss(0, 10) ** 3)) for key, _, _ in generate_skewed_rows()]
    values_df = create_df(spark, "key string, value bigint", rows)
    groups = [
        (group[0][0], [value for _, value in group]) for group in group_by_key(rows)
    ]

    p95_df = (
        rank_values(values_df, ["key"], "value")
        .groupBy("key")
        .agg(percentile_at("value", 95))
    )

    assert_same_rows(
        collect_sorted_rows(p95_df),
        [(key, group[ceil(len(group) * 95 / 100) - 1]) for key, group in groups],
    )
    assert_same_rows(
        collect_sorted_rows(medians(values_df, ["key"], "value")),
        [(key, float(statistics.median(group)), len(group)) for key, group in groups],
    )
