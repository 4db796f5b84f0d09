"""Contract tests for all operators: edge cases, empty input, column name conflicts and partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, octet_length

from minutemill.llm import queries
from minutemill.llm.byte_bpe import encode_texts
from minutemill.llm.exact_dedup import exact_duplicate_groups
from minutemill.llm.language import identify_languages, train_language_model
from minutemill.llm.mixing import allocate_copies, assign_round_robin_weights
from minutemill.llm.personal_data import find_personal_data
from minutemill.llm.scaled_sketch import sketch_documents
from minutemill.llm.sharding import assign_shards, build_edges_by_key
from minutemill.llm.simhash import near_duplicate_groups
from minutemill.llm.token_counts import PieceAutomaton, count_tokens
from minutemill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS_WITH_ID,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_final_plan


def toxicity(docs):
    labels = docs.select("doc_id", (col("lang") == "de").cast("int").alias("toxic"))
    return score_toxicity(docs, train_toxicity_model(docs, labels))


def shards(docs):
    nodes = docs.withColumn("size", octet_length("text"))
    sharded = assign_shards(nodes, build_edges_by_key(nodes, "text"), shards=3)
    return sharded.select("doc_id", "shard", "slot")


OPERATORS = {
    "toxicity": toxicity,
    "personal_data": find_personal_data,
    "simhash": near_duplicate_groups,
    "byte_bpe": lambda docs: encode_texts(
        docs, queries.load_default_tokenizer(), round_trip=True
    ),
    "sharding": shards,
    "exact_dedup": exact_duplicate_groups,
    "sketch": sketch_documents,
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "token_counts": lambda docs: count_tokens(
        docs, PieceAutomaton(["o", "##n", "##e"])
    ),
    "mixing": lambda docs: allocate_copies(
        docs, assign_round_robin_weights(docs, (1, 2, 3))
    ),
}
OPERATORS_REQUIRING_ID = ("simhash", "exact_dedup")


def collect_row_reprs(df) -> list[str]:
    return sorted(map(repr, df.toArrow().to_pylist()))


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_unaffected_by_conflicting_columns_and_repartitioning(
    spark, name
):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)

    baseline = OPERATORS[name](docs)
    with_conflicts = OPERATORS[name](with_conflicting_columns(docs).repartition(3))

    rows = EDGE_CASE_ROWS_WITH_ID if name in OPERATORS_REQUIRING_ID else EDGE_CASE_ROWS
    assert Counter(baseline.toArrow()["doc_id"].to_pylist()) == Counter(
        row[0] for row in rows
    )
    assert collect_row_reprs(baseline) == collect_row_reprs(with_conflicts)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_consistent_schema(spark, name):
    empty_result, baseline = (
        OPERATORS[name](create_documents_df(spark, rows))
        for rows in ([], EDGE_CASE_ROWS[:1])
    )

    assert empty_result.collect() == [] and len(baseline.collect()) == 1
    assert empty_result.dtypes == baseline.dtypes


@pytest.mark.parametrize(
    "name", ["toxicity", "byte_bpe", "sketch", "language", "token_counts"]
)
def test_per_document_operators_use_one_python_udf_and_no_shuffle(spark, name):
    plan = get_final_plan(
        OPERATORS[name](create_documents_df(spark, EDGE_CASE_ROWS[:5]))
    )

    assert plan.count("in_pieces(") == 1 and "Exchange" not in plan
