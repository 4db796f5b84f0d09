"""Arrow UDF helpers for processing text with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Matches the seed of Spark's ``xxhash64``, so UDFs and SQL expressions produce the same hashes.
HASH_SEED = 42
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17

Chunks = Iterator[pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_ranges(texts: pa.Array, piece_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each exceeding ``piece_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // piece_bytes, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def map_text_partitions(
    func: Callable[[Chunks], Chunks],
    return_type: str,
    text: Column | str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each partition's iterator of text chunks, producing one value per row."""

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts[span]
            for texts in batches
            for span in chunk_ranges(texts, piece_bytes)
        )

    return apply_in_chunks(sanitize_text(text))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text chunk, producing one value per row.

    Use instead of :func:`map_text_partitions` when no per-partition setup is needed. Columns built
    this way share one Python worker.
    """

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in chunk_ranges(texts)])

    return apply_in_chunks(sanitize_text(text))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` space-joined words.

    The text is lowercased (ASCII only) and split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words produces one shingle, and text with no words produces none.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64)
