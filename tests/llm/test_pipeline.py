"""Per-stage and end-to-end tests for the corpus pipeline. The insults are synthetic."""

import pytest

import corpus_pipeline
from minutemill.llm.tables import read_labels
from minutemill.storage.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    library_encoding,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
LEAST, GREATEST = -(2**63), 2**63 - 1


def collect_doc_ids(docs) -> list:
    return [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = [
        (0, generate_text(0, 3000), "en", "a"),
        (1, "you stupid worthless idiot, pathetic moron", "en", "a"),
        (2, generate_text(0, 3000).replace(" ", " \n"), "en", "a"),
        (3, generate_text(0, 3000) + " more", "en", "a"),
        (4, generate_text(4, 1500), "en", "b"),
    ]
    docs = create_documents_df(spark, rows)
    ids_per_stage = []
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, sample_dir))
        ids_per_stage.append(collect_doc_ids(docs))

    # Source b's target is 3,000 of 4,500 words. Source a's 1,500 is half its document, which rounds up.
    assert ids_per_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4, 4], [0, 4, 4]]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [None, LEAST, 1, 2, 3, 4, 5, 6, 7, 7, GREATEST]),
        ("exact_dedup", [LEAST, 1, 3, 4, 5, 6, GREATEST]),
        ("simhash_near_dedup", [LEAST, 1, 4, 5, 6, GREATEST]),
        ("source_mixing", None),
        ("byte_bpe", [None, LEAST, 1, 2, 3, 4, 5, 6, 7, 7, GREATEST]),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, sample_dir, name, expected
):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))

    result, empty_result = (
        STAGES[name](spark, df, sample_dir) for df in (docs, docs.limit(0))
    )

    if expected is None:
        # The long text makes the budget so large that the small sources reach their upsampling cap.
        assert [
            collect_doc_ids(result).count(doc_id) for doc_id in (None, 1, 2, 7)
        ] == [3, 3, 0, 6]
    else:
        assert collect_doc_ids(result) == expected
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes and set(collect_sorted_rows(result)) <= set(
            collect_sorted_rows(docs)
        )
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_pipeline_filters_deduplicates_and_tokenizes_sample(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    labels = read_labels(spark, sample_dir)
    toxic_ids = set(collect_doc_ids(labels.filter("toxic = 1")))

    tokens = dict(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "token_ids").collect()
    )

    assert len({texts[doc_id] for doc_id in tokens}) == len(tokens) > len(texts) / 2
    assert len(toxic_ids & tokens.keys()) < 0.15 * len(toxic_ids)
    assert all(
        ids == library_encoding().encode_ordinary(texts[doc_id])
        for doc_id, ids in tokens.items()
    )
