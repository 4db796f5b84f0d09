"""Finds 64-bit fingerprints within a Hamming distance, using covering code anchors as join keys.

Every word lies within the code's radius of exactly one anchor, its nearest codeword. A word that
differs from it in at most t bits lies within radius + t of that anchor. Each word is therefore
replicated to all anchors in that range (the probe side) and compared with the words for which that
anchor is the nearest (the build side). See Afrati et al., "Anchor-Points Algorithms for Hamming and
Edit Distances Using MapReduce", 2014.

A useful code over all 64 bits would replicate a fingerprint to thousands of anchors, so the code is
applied to a few segments and the threshold is split among them. Two fingerprints that exceed the
threshold of every segment also exceed the overall threshold, so no match is missed.

Near-duplicates of one text skew a few anchors, where the comparison count grows quadratically. With
millions of fingerprints, it is cheaper to treat every 64-bit word as an anchor and match on the
midpoints between fingerprints. This bounds the work per fingerprint regardless of group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize

TILE_SIZE = 16_384
# Limits the broadcast table of word-to-anchor offsets; large enough for a distance of 11.
MAX_OFFSETS = 500_000
# Approximate cost of shuffling and aggregating one row, measured in comparisons.
_COMPARISONS_PER_ROW = 4_000
_COMPARISONS_PER_BATCH = 1 << 19
_SAMPLES_PER_TILE = 256
_VISITS_PER_TASK = 1 << 23


@dataclass(frozen=True)
class CoveringCode:
    """A perfect cyclic code on words of ``length`` bits, given by its ``generator`` polynomial."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        """Number of parity check bits. One in ``2**check_bits`` words is an anchor."""
        return self.generator.bit_length() - 1

    def reaches(self, max_distance: int) -> list[int]:
        """Return each segment's search radius: the code radius plus its share of the threshold."""
        num_segments = min(round(64 / self.length), max_distance + 1)
        return [
            self.radius + (max_distance - i) // num_segments
            for i in range(num_segments)
        ]

    def offset_count(self, max_distance: int) -> int:
        """Return the number of words within the search radius, summed over all segments."""
        search_radii = self.reaches(max_distance)
        return sum(
            comb(self.length, bits)
            for radius in search_radii
            for bits in range(radius + 1)
        )

    def cost(self, num_fingerprints: int, max_distance: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        fanout = self.offset_count(max_distance) / 2**self.check_bits
        return fanout * (
            _COMPARISONS_PER_ROW
            + num_fingerprints / 2 ** (self.length - self.check_bits)
        )

    def syndrome(self, word: Column) -> Column:
        """Return ``word`` modulo the generator. Words with equal syndromes differ by a codeword."""
        masks, remainder = [0] * self.check_bits, 1
        for position in range(self.length):
            masks = [
                mask | (remainder >> i & 1) << position for i, mask in enumerate(masks)
            ]
            remainder = min(remainder << 1, remainder << 1 ^ self.generator)
        parities = (bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
        return sum(parity * 2**i for i, parity in enumerate(parities))


# Few anchors and low fan-out: 4,096 anchors per segment, and 12 probes at a distance of 4.
GOLAY = CoveringCode(length=23, generator=0b110001110101, radius=3)
# For billions of fingerprints: 67 million anchors per segment, and 172 probes.
HAMMING = CoveringCode(length=31, generator=0b100101, radius=1)


def select_cheapest_code(num_fingerprints: int, max_distance: int) -> CoveringCode:
    """Return the code with the lowest estimated cost. All codes find the same matches."""
    candidates = [
        code
        for code in (GOLAY, HAMMING)
        if code.offset_count(max_distance) <= MAX_OFFSETS
    ]
    if max_distance < 0 or not candidates:
        raise ValueError(f"no code covers a distance of {max_distance} bits")
    return min(candidates, key=lambda code: code.cost(num_fingerprints, max_distance))


def find_spanning_edges(
    points: DataFrame,
    max_distance: int,
    code: CoveringCode,
    tile_size: int = TILE_SIZE,
    max_homes: int | None = None,
) -> DataFrame:
    """Return (``high``, ``low``) edges spanning the components of pairs within ``max_distance``.

    ``points`` has one ``node`` per distinct ``fingerprint``. A skewed anchor is split into tiles of
    about ``tile_size`` points per side. A tile emits at most one edge per node, however many of its
    pairs match. Anchors with more than about ``max_homes`` build-side points use midpoint matching
    instead; the default is the break-even size. Both strategies give the same connected components.
    """
    if max_homes is None:
        num_segments = len(code.reaches(max_distance))
        max_homes = (
            _half_radius_ball_size(max_distance) * _COMPARISONS_PER_ROW // num_segments
        )
    replicas = _replicate_to_anchors(points, max_distance, code)
    grids = _plan_skew_grids(replicas, tile_size)
    with_grids = null_safe_join(replicas, grids, ["anchor"])
    is_hot = zeroifnull("rows") * tile_size > max_homes
    if grids.filter(is_hot).isEmpty():
        return _find_edges_in_tiles(with_grids, max_distance)
    hot_points = materialize(
        with_grids.filter(is_hot).select("fingerprint", "node").distinct(), "crowds"
    )
    tile_edges = _find_edges_in_tiles(with_grids.filter(~is_hot), max_distance)
    return tile_edges.unionByName(_find_edges_via_midpoints(hot_points, max_distance))


def _find_edges_in_tiles(replicas: DataFrame, max_distance: int) -> DataFrame:
    point = struct("fingerprint", "node")
    is_build_side = col("at_home")
    tiles = (
        replicas.withColumn("tile", explode(_assign_tiles()))
        .groupBy("anchor", "tile")
        .agg(
            collect_list(when(is_build_side, point)).alias("homes"),
            collect_list(when(~is_build_side, point)).alias("visitors"),
        )
        .filter((F.size("homes") > 0) & (F.size("visitors") > 0))
        .filter((F.size("visitors") > 1) | (col("homes") != col("visitors")))
    )

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(
                _unpack_points(batch["homes"]), _unpack_points(batch["visitors"])
            )
            high, low = np.hstack(
                [_spanning_forest(*tile, max_distance) for tile in sides]
            )
            yield pa.record_batch({"high": high, "low": low})

    return tiles.select("homes", "visitors").mapInArrow(
        compute_edges, "high bigint, low bigint"
    )


def _half_radius_ball_size(max_distance: int) -> int:
    """Return the size of a 64-bit Hamming ball of radius ``ceil(max_distance / 2)``."""
    return sum(comb(64, bits) for bits in range((max_distance + 1) // 2 + 1))


def _find_edges_via_midpoints(points: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each point to all words within half the distance and link it to their hubs.

    A word's hub is the smallest node within half the distance, rounded down. The hub is therefore
    within ``max_distance`` of every point replicated to that word, so no comparisons are needed.
    Each word receives at most :func:`_half_radius_ball_size` points.
    """
    num_partitions = (
        points.count() * _half_radius_ball_size(max_distance) // _VISITS_PER_TASK + 1
    )
    anchor = col("anchor")
    bit = col("bit")
    fingerprint = col("fingerprint")
    replicas = points.repartition(num_partitions, "node")
    replicas = replicas.withColumns({"anchor": fingerprint, "bit": lit(64)})
    for _ in range((max_distance + 1) // 2):
        # Flip bits in descending order so each word is generated once; -1 means stop flipping.
        next_bit = explode(sequence(lit(-1), greatest(bit - 1, lit(-1))))
        flip_mask = when(bit >= 0, expr("shiftleft(1L, bit)")).otherwise(0)
        replicas = replicas.withColumn("bit", next_bit).withColumn(
            "anchor", anchor.bitwiseXOR(flip_mask)
        )
    is_close = bit_count(anchor.bitwiseXOR(fingerprint)) <= max_distance // 2
    hub = F.min(when(col("is_close"), col("node"))).over(Window.partitionBy("anchor"))
    return (
        replicas.select("anchor", "node", is_close.alias("is_close"))
        .repartition(num_partitions, "anchor")
        .withColumn("hub", hub)
        .filter(col("node") != col("hub"))
        .select(
            greatest("node", "hub").alias("high"), least("node", "hub").alias("low")
        )
    )


def _replicate_to_anchors(
    points: DataFrame, max_distance: int, code: CoveringCode
) -> DataFrame:
    """Emit a probe row per ``anchor`` in range and a build row (``at_home``) for the nearest."""
    search_radii = code.reaches(max_distance)
    offset_rows = [
        {"segment": segment, "offset": sum(bits), "at_home": is_build_side}
        for segment, search_radius in enumerate(search_radii)
        for is_build_side, radius in ((True, code.radius), (False, search_radius))
        for distance in range(radius + 1)
        for bits in combinations([1 << i for i in range(code.length)], distance)
    ]
    offsets = points.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows))
    offsets = offsets.withColumn("syndrome", code.syndrome(col("offset")))
    words = (
        shiftrightunsigned("fingerprint", segment * code.length).bitwiseAND(
            2**code.length - 1
        )
        for segment in range(len(search_radii))
    )
    codeword = col("word").bitwiseXOR(col("offset"))
    return (
        points.select(
            "fingerprint", "node", posexplode(array(*words)).alias("segment", "word")
        )
        .withColumn("syndrome", code.syndrome(col("word")))
        .join(broadcast(offsets), ["segment", "syndrome"])
        .withColumn("anchor", codeword * len(search_radii) + col("segment"))
        .select("anchor", "at_home", "fingerprint", "node")
    )


def _plan_skew_grids(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Return the tile grid dimensions (``rows``, ``columns``) for each skewed ``anchor``.

    Skew is estimated from a sample, which affects only load balancing, never the result.
    """
    is_build_side = col("at_home")
    sample_interval = max(tile_size // _SAMPLES_PER_TILE, 1)
    sample = replicas.filter(F.hash("fingerprint") % sample_interval == 0)
    grids = sample.groupBy("anchor").agg(
        ceil(count_if(is_build_side) * sample_interval / tile_size).alias("rows"),
        ceil(count_if(~is_build_side) * sample_interval / tile_size).alias("columns"),
    )
    return materialize(grids.filter(col("columns") > 1), "anchors")


def _assign_tiles() -> Column:
    """Return tile ids: one grid row for a build-side point, one column for a probe-side point."""
    rows, columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    row, column = (pmod(xxhash64("fingerprint"), size) for size in (rows, columns))
    return when(
        col("at_home"), sequence(row * columns, (row + 1) * columns - 1)
    ).otherwise(sequence(column, rows * columns - 1, columns))


def _unpack_points(point_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of points to a 2 x n array: fingerprints in row 0, nodes in row 1."""
    points = np.vstack([field.to_numpy() for field in point_lists.flatten().flatten()])
    return np.split(
        points, np.cumsum(point_lists.value_lengths().to_numpy())[:-1], axis=1
    )


def _spanning_forest(
    build_side: np.ndarray, probe_side: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x n array of edges from each non-root node to its component's smallest node."""
    build_bits = build_side[0].view(np.uint64)
    probe_bits = probe_side[0].view(np.uint64)
    nodes, inverse = np.unique(
        np.concatenate([build_side[1], probe_side[1]]), return_inverse=True
    )
    build_inverse, probe_inverse = np.split(inverse, [len(build_bits)])
    roots = np.arange(len(nodes))
    batch_size = max(_COMPARISONS_PER_BATCH // len(probe_bits), 1)
    for start in range(0, len(build_bits), batch_size):
        distances = np.bitwise_count(
            build_bits[start : start + batch_size, None] ^ probe_bits
        )
        build_idx, probe_idx = np.divmod(
            np.flatnonzero(distances <= max_distance), len(probe_bits)
        )
        roots = _union_pairs(
            roots, build_inverse[start + build_idx], probe_inverse[probe_idx]
        )
    edges = np.vstack([nodes, nodes[roots]])
    return edges[:, edges[0] != edges[1]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach larger roots to smaller ones, then compress all paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
