"""Tests for exact deduplication and its Patricia trie against dict and SQL references."""

import random
import re
from collections import defaultdict

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from minutemill.llm import queries
from minutemill.llm.exact_dedup import (
    _deduplicate_locally,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from minutemill.llm.patricia import PatriciaTrie
from minutemill.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
)
from tests.support import get_final_plan, collect_sorted_rows

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.integers(-9, 9)))
)
def test_trie_matches_reference_dict(insertions):
    trie, expected = PatriciaTrie(), defaultdict(list)
    for key, doc_id in insertions:
        trie.insert(key, doc_id)
        expected[key].append(doc_id)

    actual = [
        (key, [node.owner, *sorted(node.others)], node.copies)
        for key, node in trie.spill()
    ]

    assert sorted(actual) == sorted(
        (key, sorted(ids), len(ids)) for key, ids in expected.items()
    )
    assert trie.held_bytes == 0 and not list(trie.spill())


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"trie_bytes": 0},
        {"content_hash": lambda content: F.hex(crc32(content) % 2)},
    ],
    ids=["usual", "spilling at once", "colliding hashes"],
)
def test_duplicate_groups_match_reference_dict(spark, options):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab \t\n ", k=rng.randrange(6))) for _ in range(2000)]
    texts += ["the same"] * 1000
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)

    actual = exact_duplicate_groups(
        create_documents_from_texts(spark, texts).repartition(5), **options
    )

    assert collect_sorted_rows(actual, *GROUP_COLUMNS) == sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )


def test_local_deduplication_emits_repeated_text_once():
    rows = [("aa", doc_id, 1, b"hot") for doc_id in range(500, 0, -1)]

    rows_with_text = [
        row for row in _deduplicate_locally(rows, trie_bytes=0) if row[3] is not None
    ]

    assert rows_with_text == [("aa", 1, 500, b"hot", None)]


@pytest.mark.parametrize("partitions", [1, 11])
def test_treats_null_as_empty_and_deduplicates_identical_rows(spark, partitions):
    rows = [
        *EDGE_CASE_ROWS[:3],
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[-1],
    ]
    docs = create_documents_df(spark, rows).repartition(partitions)

    assert collect_sorted_rows(exact_duplicate_groups(docs), *GROUP_COLUMNS) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        rows[0],
        rows[2],
        rows[3],
    ]


def test_dropping_few_duplicates_does_not_reshuffle_text(spark):
    deduplicated = drop_exact_duplicates(
        create_documents_from_texts(spark, ["a b", "c", "a  b", None, ""])
    )

    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,), (1,), (3,)]
    assert "hashpartitioning" not in get_final_plan(deduplicated)


def test_skewed_id_is_reduced_map_side_without_broadcast(spark):
    docs = create_documents_df(
        spark, [*[(7, "hot")] * 500, (7, "cold"), (8, "hot"), (9, "own")]
    )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_exact_duplicates(
            docs.repartition(4).select("text", "doc_id")
        )

        assert collect_sorted_rows(deduplicated) == [("cold", 7), ("own", 9)]
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(deduplicated))


def test_sample_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()

    result = queries.exact_duplicates(spark, sample_dir)

    assert result.columns == expected.column_names and collect_sorted_rows(
        result
    ) == collect_sorted_rows(expected)
