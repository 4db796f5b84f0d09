"""Tests for scaled sketches against exact shingle sets."""

import pytest
import xxhash

from minutemill.llm import scaled_sketch
from minutemill.llm.scaled_sketch import (
    containment,
    jaccard_similarity,
    sketch,
    sketch_documents,
)
from tests.llm.corpus import LONG_TEXT, create_documents_from_texts, generate_text
from tests.support import create_df


def compute_reference_sketch(text: str | None, fraction: float) -> list[int]:
    words = (text or "").lower().split()
    shingles = (
        [words[i : i + 5] for i in range(max(len(words) - 4, 1))] if words else []
    )
    hashes = {
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) // 2
        for shingle in shingles
    }
    return sorted(value for value in hashes if value < fraction * 2**63)


def sketch_text_pairs(spark, *pairs):
    texts = create_df(spark, "first string, second string", pairs)
    return texts.select(
        sketch("first").alias("first"), sketch("second").alias("second")
    )


@pytest.mark.parametrize("fraction", [1, 1 / 8, 1 / 1024])
def test_sketch_contains_all_hashes_below_threshold(spark, fraction):
    texts = [None, "", "Two\twords", "again " * 100, generate_text(1), LONG_TEXT]

    rows = sorted(
        sketch_documents(create_documents_from_texts(spark, texts), fraction).collect()
    )

    assert [row.sketch for row in rows] == [
        compute_reference_sketch(text, fraction) for text in texts
    ]


def test_containment_detects_short_passage_in_much_longer_text(spark):
    passage = " ".join(LONG_TEXT.split()[-600:])
    candidates = (
        passage,
        f"{passage} {generate_text(1, 600)}",
        generate_text(2, 600),
        "",
    )
    pairs = sketch_text_pairs(
        spark, *((candidate, LONG_TEXT) for candidate in candidates)
    )

    rows = pairs.select(
        containment("first", "second"), jaccard_similarity("first", "second")
    ).collect()

    assert [row[0] for row in rows] == [1, pytest.approx(0.5, abs=0.12), 0, None]
    assert all(row[1] < 0.01 for row in rows)


def test_sketches_estimate_jaccard_similarity(spark):
    shared_text = generate_text(1, 2000)
    overlapping_pair = (
        f"{shared_text} {generate_text(2, 2000)}",
        f"{shared_text} {generate_text(3, 2000)}",
    )
    pairs = sketch_text_pairs(
        spark, overlapping_pair, (shared_text, shared_text.upper()), (None, "")
    )

    similarities = [
        row[0] for row in pairs.select(jaccard_similarity("first", "second")).collect()
    ]

    assert similarities == [pytest.approx(1 / 3, abs=0.06), 1, 1]


def test_sketches_merge_and_downsample_without_original_texts(spark):
    texts = generate_text(1, 900), f"{generate_text(1, 400)} {generate_text(2, 900)}"
    downsampled = scaled_sketch.downsample_sketch(
        scaled_sketch.merge_sketches("first", "second"), 1 / 32
    )

    actual = (
        sketch_text_pairs(spark, texts)
        .select(downsampled, scaled_sketch.serialize_sketch(downsampled))
        .first()
    )

    expected = sorted(
        {value for text in texts for value in compute_reference_sketch(text, 1 / 32)}
    )
    assert tuple(actual) == (expected, ",".join(f"{value:x}" for value in expected))


def test_rejects_invalid_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        sketch(fraction=0)
