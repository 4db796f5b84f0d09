"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, length, lit, when

from minutemill.analytics import sketches
from minutemill.plans import estimates
from minutemill.plans.statements import cte_statement
from tests.support import make_timestamp, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% or 2."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_distinct_clients(spark, data_dir):
    exact = run_sql(data_dir, cte_statement("exact_distinct_clients"))
    assert_close_counts(
        collect_sorted_rows(estimates.approx_distinct_clients(spark, data_dir)),
        collect_sorted_rows(exact),
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    requests_df = spark.range(600_000).select(
        lit("o").alias("shn"),
        when(col("id") < 300_000, make_timestamp())
        .otherwise(make_timestamp(hours=24))
        .alias("event_time"),
        (col("id") % 400_000).cast("string").alias("chi"),
    )
    sketches_df = sketches.build_client_sketches(requests_df)

    assert all(
        size < 17_000 for (size,) in collect_sorted_rows(sketches_df, length("summary"))
    )
    assert_close_counts(
        collect_sorted_rows(
            sketches.estimate_distinct_clients(sketches_df), "period", "clients"
        ),
        [("2024-01-01", 300_000), ("2024-01-02", 300_000), ("all", 400_000)],
    )


def test_field_cardinality(spark, data_dir):
    exact = run_sql(data_dir, cte_statement("exact_field_cardinality"))
    assert_close_counts(
        collect_sorted_rows(estimates.approx_tag_cardinality(spark, data_dir)),
        collect_sorted_rows(exact),
    )


def test_latency_percentiles_are_within_rank_error_bounds(spark, data_dir):
    groups = collect_sorted_rows(run_sql(data_dir, cte_statement("sorted_serve_times")))

    actual = collect_sorted_rows(estimates.approx_latency_percentiles(spark, data_dir))

    assert [row[:4] for row in actual] == [
        (*key, len(latencies), latencies[-1]) for *key, latencies in groups
    ]
    for row, (*_, latencies) in zip(actual, groups):
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            tolerance = 0.005 * len(latencies) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(latencies)
                <= max_rank + tolerance
            )


def test_finds_all_hot_paths_with_exact_counts(spark, data_dir):
    counts = collect_sorted_rows(run_sql(data_dir, cte_statement("requests_per_path")))
    total = sum(count for _, count in counts)

    expected = [(path, count, total) for path, count in counts if count * 500 >= total]
    assert collect_sorted_rows(estimates.approx_hot_paths(spark, data_dir)) == expected
