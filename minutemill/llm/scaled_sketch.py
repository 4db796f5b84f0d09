"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

A fixed-size sketch samples long texts at a lower rate than short ones, so it cannot detect that a
short text is contained in a long one. FracMinHash samples the same shingles in every document.
Sketch size grows with text length, and the union or intersection of two sketches equals the sketch
of the union or intersection of their shingle sets (Irber et al., "Lightweight compositional
analysis of metagenomes with FracMinHash", 2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    lit,
    lower,
    size,
    sort_array,
    transform,
    try_divide,
)

from minutemill.llm.texts import (
    as_bytes,
    to_list_array,
    map_text_chunks,
    shingle_hashes,
)

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def _max_hash(fraction: float) -> int:
    """Return the largest hash to keep. Hashes are 63-bit to sort correctly as signed Spark longs."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return max(int(fraction * 2**63) - 1, 0)


def sketch(
    text: Column | str = "text",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range.

    The sketch is empty if the text has no words, and may be empty if it has fewer than
    1 / ``fraction`` words.
    """
    max_hash = _max_hash(fraction)

    def sample_hashes(text: bytes) -> np.ndarray:
        hashes = (shingle_hashes(text, shingle_words) >> 1).view(np.int64)
        return np.unique(hashes[hashes <= max_hash])

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = list(map(sample_hashes, as_bytes(texts)))
        return to_list_array(list(map(len, sketches)), np.concatenate(sketches))

    return map_text_chunks(compute_sketches, "array<bigint>", text)


def sketch_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, without a shuffle.

    Duplicate rows and null ids are preserved. Texts are not truncated, and null or empty text
    produces an empty sketch. Duplicate shingles count once. Other columns are ignored regardless
    of name. Empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", sketch("text", fraction, shingle_words).alias("sketch")
    )


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return sort_array(array_union(left, right))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` without rereading the text."""
    return F.filter(hashes, lambda value: value <= _max_hash(fraction))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity. Only identical sketches, including two empty ones, score 1."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def serialize_sketch(hashes: Column | str) -> Column:
    """Format a sketch as comma-separated hex values for text-only stores."""
    return lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))
