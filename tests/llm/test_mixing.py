"""Tests for source mixing against hand-computed targets and reference Pareto sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from minutemill.llm import queries
from minutemill.llm.mixing import (
    MixRule,
    allocate_copies,
    assign_round_robin_weights,
    mix_sources,
)
from tests.llm.corpus import create_documents_df, load_sample_texts
from tests.support import get_final_plan, create_df, collect_sorted_rows


def create_corpus_df(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def create_weights_df(spark, weights: dict):
    return create_df(spark, "source string, weight double", weights.items())


def assert_near_targets(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        allocated_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(allocated_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "🙂", None]

    weights = assign_round_robin_weights(
        create_corpus_df(spark, dict.fromkeys(sources, [1, 1])), (1, 2, 3)
    )

    assert dict(weights.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "a": [10] * 50,
        "b": [10],
        "c": [10] * 9,
        None: [10] * 30,
        "d": [0],
        "e": [100],
    }
    weights = {"a": 1.0, "b": 3.0, "c": 2.0, None: 3.0, "d": 1.0}

    rows = allocate_copies(
        create_corpus_df(spark, sizes), create_weights_df(spark, weights)
    ).collect()

    # Of 1,000 words, b and d hit their caps first, c after redistribution; a and null split the remaining 700.
    targets = {"a": 175, "b": 30, "c": 270, None: 525, "d": 0, "e": 0}
    assert {row.source: row.target for row in rows} == targets
    assert_near_targets(rows)


def test_samples_documents_with_lowest_pareto_rank(spark):
    sizes = [1 + doc_id % 40 for doc_id in range(600)]
    docs = create_corpus_df(spark, {"a": sizes})
    rule = MixRule(budget=1.3, length_preference=1)
    hashes = [
        row[1]
        for row in collect_sorted_rows(docs, "doc_id", xxhash64(lit(0), "doc_id"))
    ]
    uniform = np.array([value % 2**64 / 2**64 for value in hashes])
    order = np.argsort(uniform / (1 - uniform) / np.add(sizes, 1))
    cutoff = np.abs(np.cumsum(np.take(sizes, order)) - 0.3 * sum(sizes)).argmin()

    allocation = allocate_copies(docs, create_weights_df(spark, {"a": 1.0}), rule)

    copies = dict(collect_sorted_rows(allocation, "doc_id", "copies"))
    assert copies == dict.fromkeys(range(600), 1) | dict.fromkeys(
        order[: cutoff + 1], 2
    )


def test_sampling_rates_follow_inclusion_odds(spark):
    docs = create_corpus_df(spark, {"a": [1, 7] * 3000})

    def compute_odds_ratio(length_preference: float) -> float:
        rule = MixRule(budget=0.5, length_preference=length_preference)
        allocation = allocate_copies(docs, create_weights_df(spark, {"a": 1.0}), rule)
        short_rate, long_rate = (
            rate
            for _, rate in collect_sorted_rows(allocation.groupBy("size").avg("copies"))
        )
        return long_rate / (1 - long_rate) / (short_rate / (1 - short_rate))

    assert (compute_odds_ratio(0), compute_odds_ratio(1)) == pytest.approx(
        (1, 4), rel=0.15
    )


def test_mix_replicates_rows_as_allocated_without_python_udf_or_shuffle(spark):
    docs = create_corpus_df(
        spark, {"a": list(range(60)), "b": list(range(30)), None: [5, 9]}
    )
    weights = assign_round_robin_weights(docs, (1, 2, 3))

    mixed = mix_sources(docs, weights)

    copies = Counter(
        dict(collect_sorted_rows(allocate_copies(docs, weights), "doc_id", "copies"))
    )
    assert Counter(row.doc_id for row in mixed.collect()) == copies
    assert set(copies.values()) == {0, 1, 3} and mixed.columns == docs.columns
    assert not any(
        node in get_final_plan(mixed)
        for node in ("Python", "Arrow", "ShuffleQueryStage")
    )


def test_sample_corpus_allocation_is_near_targets(spark, sample_dir):
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in load_sample_texts(sample_dir).items()
    }

    rows = queries.source_mix(spark, sample_dir).collect()

    assert {row.doc_id: row.size for row in rows} == word_counts
    assert all(row.taken == row.size * row.copies for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    assert_near_targets(rows)
