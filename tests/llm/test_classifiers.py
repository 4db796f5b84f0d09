"""Held-out accuracy tests for the toxicity and language classifiers. The insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from minutemill.llm import queries
from minutemill.llm.grams import CharacterNgrams
from minutemill.llm.language import identify_languages, train_language_model
from minutemill.llm.tables import LABEL_SCHEMA, in_fold, read_documents, read_labels
from minutemill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

INSULTS = ["blockhead", "nincompoop", "dunderpate", "halfwitted"]


def count_reference_ngrams(text: str, min_n: int, max_n: int) -> Counter:
    words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    lengths = range(min_n, max_n + 1)
    ngrams = (
        w[i : i + n] for w in words for n in lengths for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.mark.parametrize("stretch", [5, 1000])
@pytest.mark.parametrize("lengths", [(1, 3), (4, 8)])
def test_bags_count_ngrams_within_word_boundaries(monkeypatch, lengths, stretch):
    monkeypatch.setattr("minutemill.llm.grams.STRETCH", stretch)
    texts = [
        "",
        "A",
        "Añ añ, abab ABAB-7x",
        "12 ?!",
        "ends",
        "starts with a lengthier word",
    ]

    bags = CharacterNgrams(*lengths, bits=30, in_word=str.isalpha).bags(pa.array(texts))

    for row, text in enumerate(texts):
        assert sorted(bags.times[bags.row == row]) == sorted(
            count_reference_ngrams(text, *lengths).values()
        )


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        [generate_text(seed, 80), *random.Random(seed).choices(insults, k=3)]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_toxic_text(seed, INSULTS) if seed % 4 == 0 else generate_text(seed, 80)
        for seed in range(400)
    ]
    labels = [(seed, None, int(seed % 4 == 0)) for seed in range(400)]
    return create_documents_from_texts(spark, texts), create_df(
        spark, LABEL_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled)


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(spark, model):
    cases = {
        generate_toxic_text(1001, INSULTS): 1,
        "you BLOCKHEADS!!! and nincompooops": 1,
        "what a dunderpaet, so halfwittted": 1,
        f"{LONG_TEXT} {' '.join(INSULTS * 2000)}": 1,
        **dict.fromkeys([generate_text(1002), LONG_TEXT, "", "?!", None], 0),
    }

    scored = collect_sorted_rows(
        score_toxicity(create_documents_from_texts(spark, cases), model)
    )

    assert [predicted for *_, predicted in scored] == list(cases.values())
    assert all(0 <= score <= 1 for _, score, _ in scored)
    assert collect_sorted_rows(
        drop_toxic(create_documents_from_texts(spark, cases), model), "doc_id"
    ) == [(doc_id,) for doc_id, toxic in enumerate(cases.values()) if not toxic]


def test_training_respects_limits_and_gives_neutral_score_without_labels(
    spark, labelled
):
    docs, labels = labelled

    small_model = train_toxicity_model(
        docs, labels, TrainingConfig(max_subwords=5, dimensions=3)
    )
    few_docs_model = train_toxicity_model(docs, labels, TrainingConfig(max_documents=4))
    untrained_model = train_toxicity_model(docs, labels.withColumn("toxic", lit(None)))

    assert small_model.embeddings.shape == (5, 3) and len(few_docs_model.buckets) == 0
    assert collect_sorted_rows(
        score_toxicity(create_documents_from_texts(spark, INSULTS[:1]), untrained_model)
    ) == [(0, 0.5, 0)]


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(read_labels(spark, sample_dir), "doc_id")

    rows = collect_sorted_rows(held_out, "doc_id", "toxic", "predicted")

    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in rows)
    assert np.mean([predicted for _, toxic, predicted in rows if toxic]) > 0.7
    assert np.mean([predicted for _, toxic, predicted in rows if not toxic]) < 0.02


def test_held_out_labels_and_languages_do_not_leak_into_predictions(
    spark, sample_dir, home
):
    def corrupt_fold(column: str, fold: tuple[int, int], value) -> dict:
        return {column: when(in_fold(*fold), value).otherwise(col(column))}

    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    docs.withColumns(corrupt_fold("lang", (2, 4), "xx")).write.parquet(
        f"{home}/documents.parquet"
    )
    labels.withColumns(corrupt_fold("toxic", (1, 3), 1)).write.parquet(
        f"{home}/labels.parquet"
    )

    for query in (queries.toxicity_scores, queries.document_languages):
        assert collect_sorted_rows(query(spark, home)) == collect_sorted_rows(
            query(spark, sample_dir)
        )


def test_language_accuracy_on_held_out_sample(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    ground_truth = read_documents(spark, sample_dir)

    rows = collect_sorted_rows(
        predictions.join(ground_truth, "doc_id"), "lang", "lang_pred"
    )

    assert np.mean([lang == lang_pred for lang, lang_pred in rows]) > 0.97


def test_posteriors_match_reference_naive_bayes(spark):
    texts_by_lang = {"en": ["the cat", "that hat"], "de": ["die Katze hat"]}
    rows = [(0, text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    model = train_language_model(
        create_documents_df(spark, [*rows, (1, "hat hat hat", None)])
    )

    def joint_score(lang: str) -> float:
        counts = count_reference_ngrams(" ".join(texts_by_lang[lang]), 1, 3)
        total = counts.total() + 0.1 * model.grams.buckets
        ngrams = count_reference_ngrams("hat", 1, 3).elements()
        return len(texts_by_lang[lang]) * math.prod(
            (counts[ngram] + 0.1) / total for ngram in ngrams
        )

    assert collect_sorted_rows(
        identify_languages(
            create_documents_from_texts(spark, ["Hat!", None, "", "12 ?! ½"]), model
        )
    ) == [
        (
            0,
            "en",
            pytest.approx(
                joint_score("en") / (joint_score("en") + joint_score("de")), rel=1e-5
            ),
        ),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
    ]


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    tied_docs = create_documents_df(spark, [(0, "same", "b"), (1, "same", "a")])
    many_language_docs = create_documents_df(
        spark, [(i, "x", str(i)) for i in range(257)]
    )

    predictions = identify_languages(tied_docs, train_language_model(tied_docs))

    assert collect_sorted_rows(predictions) == [(0, "a", 0.5), (1, "a", 0.5)]
    with pytest.raises(ValueError, match="256 languages"):
        train_language_model(many_language_docs)
