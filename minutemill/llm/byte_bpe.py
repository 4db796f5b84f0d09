"""Byte-level byte-pair encoding (BPE) and decoding from an existing rank file.

A regex splits each text into pre-tokens. Within a pre-token, the adjacent pair that forms the
lowest-ranked token is merged, leftmost first, until no mergeable pair remains. The distinct
pre-tokens of a batch share one linked list and one :class:`RankQueue`, so all pairs of a rank are
merged in one vectorized NumPy step, and a multi-megabyte pre-token costs no more per byte than a
word. No shuffle is required.
"""

import base64
import sys
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from minutemill.llm.rank_queue import RankQueue
from minutemill.llm.texts import (
    Chunks,
    to_list_array,
    map_text_partitions,
    chunk_ranges,
)

# Contractions, then words, numbers and punctuation with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Larger chunks contain more duplicate pre-tokens, which are encoded only once.
_CHUNK_BYTES = 8 << 20
_PRE_TOKENS_TYPE = pa.list_(pa.binary())


class BytePairCoder:
    """Encodes and decodes arrays of texts. A token's ID is its rank; every byte must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        # Sentinel used as the separator between pre-tokens and as the rank of an unmergeable pair.
        self._none = max(token_by_rank) + 1
        self._merged_away = self._none + 1
        self._pattern = regex.compile(pattern)
        self._kinds = _build_char_classes() if pattern == SPLIT_PATTERN else None
        self._tokens = pa.array(map(token_by_rank.get, range(self._none)), pa.binary())
        self._sizes = np.append(pc.binary_length(self._tokens).fill_null(0), 1)
        # A narrow dtype fits more IDs in the CPU cache and sorts faster.
        id_dtype = np.min_scalar_type(self._merged_away)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], id_dtype
        )
        self._byte_pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), self._none) for pair in range(1 << 16)],
            id_dtype,
        )
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, pair_ranks = np.array(pairs, id_dtype).reshape(-1, 3).T
        self._on_left = _MergeIndex(right, left, pair_ranks, self._none)
        self._on_right = _MergeIndex(left, right, pair_ranks, self._none)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCoder":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Special tokens are treated as ordinary text."""
        chunks = (
            self._split(texts[chunk_range]) for chunk_range in chunk_ranges(texts)
        )
        pre_tokens = pa.chunked_array(chunks, _PRE_TOKENS_TYPE).combine_chunks()
        distinct = pre_tokens.values.dictionary_encode()
        ids = self._encode_pre_tokens(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to bytes, or to null if it is null or has a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._none))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        token_lists = to_list_array(ids.value_lengths().fill_null(0).to_numpy(), tokens)
        return pc.if_else(ids.is_valid(), pc.binary_join(token_lists, b""), None)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if self._kinds is not None:
            return _pre_tokenize(texts, self._kinds)
        return pa.array(
            list(map(self._pattern.findall, texts.to_pylist())), _PRE_TOKENS_TYPE
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Map in-vocabulary pre-tokens directly to their IDs, and merge the rest from their bytes."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        data, offsets = _concat_bytes(pc.if_else(in_vocab, b"?", pre_tokens))
        data = np.insert(data, offsets, 0)
        sep_pos = offsets + np.arange(len(offsets))
        ids = self._byte_ids[data]
        ids[sep_pos], ids[sep_pos[:-1][in_vocab] + 1] = (
            self._none,
            vocab_ids.drop_null().to_numpy(),
        )
        pair_ranks = self._byte_pair_ranks[
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        ]
        pair_ranks[sep_pos] = pair_ranks[sep_pos - 1] = self._none

        merged = self._merge(ids, pair_ranks)
        is_sep = merged == self._none
        return to_list_array(
            np.diff(np.flatnonzero(is_sep)) - 1, merged[~is_sep].astype(np.int32)
        )

    def _merge(self, ids: np.ndarray, pair_ranks: np.ndarray) -> np.ndarray:
        """Apply all merges to an array of token IDs that starts and ends with a separator.

        A merged token's ID is stored at its first and last byte positions, so its length locates
        both neighbours. A pair's rank is stored at its first byte position.
        """
        sizes = self._sizes
        scratch = np.full(self._none + 1, self._none, ids.dtype)
        queue = RankQueue(self._none)
        queue.push(pair_ranks, np.arange(len(ids), dtype=np.int32))
        while queue:
            rank, candidates = queue.pop()
            # Drop stale entries, whose pair was changed by a merge after they were queued.
            candidates = candidates.compress(pair_ranks.take(candidates) == rank)
            if not len(candidates):
                continue
            candidates.sort()
            pos = _drop_overlapping_pairs(candidates.astype(np.intp), sizes[rank])
            right = pos + sizes[rank]
            left_ids, right_ids = ids[pos - 1], ids[right]
            left_ids[1:][right[:-1] == pos[1:]] = rank
            left_ranks = self._on_left.ranks_with(rank, left_ids, scratch)
            right_ranks = self._on_right.ranks_with(rank, right_ids, scratch)
            new_ranks = np.array([left_ranks, right_ranks])
            if new_ranks.min() < rank:
                # If a merge creates a lower-ranked pair, defer the merges to its right.
                stop = (new_ranks.min(axis=0) < rank).argmax() + 1
                pos, right, left_ids, new_ranks = (
                    x[..., :stop] for x in (pos, right, left_ids, new_ranks)
                )
                queue.push(np.full(len(candidates), rank), candidates)
            left = pos - sizes.take(left_ids)
            pair_ranks[pos + sizes.take(ids[pos])] = self._merged_away
            ids[pos] = ids[right - 1] = rank
            pair_ranks[pos], pair_ranks[left] = new_ranks[1], new_ranks[0]
            queue.push(new_ranks.ravel(), np.concatenate([left, pos], dtype=np.int32))
        return ids.compress(pair_ranks != self._merged_away)


class _MergeIndex:
    """Maps each token to the tokens it can merge with on one side, and the ranks of those pairs."""

    def __init__(
        self, ids: np.ndarray, partner_ids: np.ndarray, ranks: np.ndarray, sentinel: int
    ):
        order = ids.argsort()
        self._starts = ids[order].searchsorted(np.arange(sentinel + 1)).astype(np.int32)
        self._partners = partner_ids[order]
        self._ranks = ranks[order]
        self._none = sentinel

    def ranks_with(
        self, token_id: int, neighbours: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of ``token_id`` with each neighbour, using direct indexing.

        ``scratch`` is a sentinel-filled buffer indexed by token ID. It is restored before returning.
        """
        entries = slice(self._starts[token_id], self._starts[token_id + 1])
        partner_ids = self._partners[entries].astype(np.intp)
        scratch[partner_ids] = self._ranks[entries]
        ranks = scratch.take(neighbours)
        scratch[partner_ids] = self._none
        return ranks


def _concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including 0 and the end."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    joined = pc.binary_join(to_list_array([len(texts)], texts.cast(pa.binary())), b"")[
        0
    ].as_py()
    return np.frombuffer(joined, np.uint8), offsets


def _build_char_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``SPLIT_PATTERN``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = str(code_points, "utf-32-le", "surrogatepass")
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    return class_table


def _pre_tokenize(texts: pa.Array, class_table: np.ndarray) -> pa.ListArray:
    """Return each text's ``SPLIT_PATTERN`` matches without allocating a Python object per match."""
    data, text_offsets = _concat_bytes(texts)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_split[is_char_start] = _pre_token_start_mask(
        data, is_split[is_char_start], class_table
    )
    split_offsets = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(split_offsets.astype(np.int32)), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.binary(), len(split_offsets) - 1, buffers)
    return to_list_array(np.diff(split_offsets.searchsorted(text_offsets)), pre_tokens)


def _pre_token_start_mask(
    data: np.ndarray, is_boundary: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, with one entry per character plus one for the end.

    Text boundaries are always marked. Pre-tokens are runs of a single character class, except
    around whitespace and contractions.
    """
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    classes = class_table[code_points]
    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[:-1] != classes[1:]

    # Split off the last whitespace before non-whitespace. If it is a space, it joins what follows.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_split[:-2] |= is_last_space
    is_split[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        end = apostrophes + 1
        for letter in suffix:
            end = end[~is_boundary[end]]
            end = end[code_points[end] == ord(letter)] + 1
        is_split[end - len(suffix)], is_split[end] = False, True
    return is_split


def _drop_overlapping_pairs(starts: np.ndarray, pair_size: int) -> np.ndarray:
    """Filter sorted pair starts, keeping every other one from the left in overlaps such as ``aaaa``."""
    overlaps = starts[:-1] + pair_size > starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    chain_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return starts[(indices - chain_start) % 2 == 0]


def encode_texts(
    docs: DataFrame, tokenizer: BytePairCoder, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and null IDs.

    With ``round_trip``, the same task also decodes the token IDs into a binary ``decoded`` column.

    Texts are never truncated, and a null or empty text has no tokens. Rank ties merge leftmost
    first. Other columns are ignored regardless of name, and empty input produces an empty result.
    """

    def encode(chunks: Chunks) -> Chunks:
        for ids in map(tokenizer.encode, chunks):
            fields = {"token_ids": ids} | (
                {"decoded": tokenizer.decode(ids)} if round_trip else {}
            )
            yield pa.StructArray.from_arrays(fields.values(), list(fields))
            # Workers are reused, so Arrow would otherwise retain this memory through later stages.
            pa.default_memory_pool().release_unused()

    return_type = (
        f"struct<token_ids array<int>{', decoded binary' if round_trip else ''}>"
    )
    encoded = map_text_partitions(encode, return_type, piece_bytes=_CHUNK_BYTES)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_tokens(encoded: DataFrame, tokenizer: BytePairCoder) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``token_ids`` (null unless all IDs are known)."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.select("doc_id", decode("token_ids").alias("decoded"))
