"""Sparse counts of hashed character n-grams, used as features by both classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from minutemill.llm.texts import chunk_ranges, sanitize_text

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Long texts are hashed in chunks of this many characters to limit the memory used by n-grams.
STRETCH = 1 << 20

_Counts = tuple[np.ndarray, np.ndarray]


class NgramCounts(NamedTuple):
    """A sparse matrix of n-gram counts per text and hash ``bucket``, sorted by ``row``."""

    texts: int
    row: np.ndarray
    bucket: np.ndarray
    times: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return np.bincount(self.row, self.times, self.texts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per bucket."""
        return np.bincount(self.row, self.times * weights[self.bucket], self.texts)


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts lowercase character n-grams from words padded with a boundary marker at each end.

    A word is a run of characters that satisfy ``in_word``. N-grams range from ``shortest`` to
    ``longest`` characters, and ``bits`` sets the hash width.
    """

    shortest: int
    longest: int
    bits: int
    in_word: Callable[[str], bool]

    @property
    def buckets(self) -> int:
        """Number of hash buckets."""
        return 1 << self.bits

    def bags(self, texts: pa.Array) -> NgramCounts:
        """Return the n-gram counts for each text, processing all texts as one batch."""
        padded = [f" {text} " for text in texts.to_pylist()]
        row_keys = np.arange(
            len(padded), dtype=np.min_scalar_type(len(padded) << self.bits)
        )
        row_keys = np.repeat(row_keys << self.bits, list(map(len, padded)))
        code_points = self._folded("".join(padded))
        starts = range(0, len(code_points), STRETCH)
        chunk_counts = (
            self._counted(code_points[i:], row_keys[i : i + STRETCH]) for i in starts
        )
        keys, counts = reduce(_merge_counts, chunk_counts)
        keys = keys.astype(np.int64)
        return NgramCounts(
            len(padded), keys >> self.bits, keys & self.buckets - 1, counts
        )

    def _counted(self, code_points: np.ndarray, row_keys: np.ndarray) -> _Counts:
        """Count n-grams starting in the range covered by ``row_keys``, by row key plus bucket."""
        keys = []
        for hashes, within_word in self._windows(
            code_points[: len(row_keys) + self.longest]
        ):
            chunk = slice(min(len(hashes), len(row_keys)))
            keys.append(
                (row_keys[chunk] | hashes[chunk] >> 32 - self.bits)[within_word[chunk]]
            )
        return np.unique(np.concatenate(keys), return_counts=True)

    def _folded(self, text: str) -> np.ndarray:
        """Return the lowercased code points, with non-word characters mapped to 0."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        lookup = np.bincount(code_points).astype(np.uint32)
        for code_point in np.flatnonzero(lookup).tolist():
            lookup[code_point] = (
                ord(chr(code_point).lower()[0]) if self.in_word(chr(code_point)) else 0
            )
        return lookup[code_points]

    def _windows(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sliding window hashes and a mask of valid n-grams for each n-gram length."""
        is_word_char = code_points != 0
        hashes = (code_points ^ _GOLDEN_RATIO) * _GOLDEN_RATIO
        within_word = is_word_char
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _GOLDEN_RATIO
            if length == 2:
                within_word = is_word_char[:-1] | is_word_char[1:]
            elif length > 2:
                within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            if length >= self.shortest:
                yield hashes, within_word


def _merge_counts(first: _Counts, second: _Counts) -> _Counts:
    keys, counts = map(np.concatenate, zip(first, second))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def count_by_label(
    labelled_docs: DataFrame,
    num_labels: int,
    grams: CharacterNgrams,
    once_per_text: bool = False,
) -> DataFrame:
    """Count the occurrences (``times``) of each ``bucket`` per zero-based ``label``.

    Each task pre-aggregates its texts, so it shuffles at most one row per label and bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_labels * grams.buckets, np.int64)
        for batch in batches:
            offsets = batch["label"].to_numpy() * grams.buckets
            for chunk in chunk_ranges(batch["text"]):
                counts = grams.bags(batch["text"][chunk])
                indices = offsets[chunk][counts.row] + counts.bucket
                np.add.at(totals, indices, 1 if once_per_text else counts.times)
        indices = np.flatnonzero(totals)
        label, bucket = np.divmod(indices, grams.buckets)
        yield pa.record_batch(
            {"label": label, "bucket": bucket, "times": totals[indices]}
        )

    return (
        labelled_docs.select(col("label").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(count_partition, "label bigint, bucket bigint, times bigint")
        .groupBy("label", "bucket")
        .agg(F.sum("times").alias("times"))
    )
