"""A priority queue over a fixed range of small integers."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    A set bit marks a non-empty bucket at the lowest level and a non-zero child word at higher
    levels. Finding the minimum rank takes one find-first-set per level, so the cost of an operation
    is independent of the total queue size.
    """

    def __init__(self, size: int):
        self._ranks = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position at its rank. Ranks above the range are sentinels and are skipped."""
        valid_indices = np.flatnonzero(ranks < self._ranks)
        if not len(valid_indices):
            return
        # NumPy's stable sort uses radix sort for 16-bit ranks.
        order = valid_indices[ranks[valid_indices].argsort(kind="stable")]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the minimum rank and all of its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit
