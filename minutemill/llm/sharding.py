"""Partition a corpus into evenly sized shards that co-locate linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first spread
evenly across shards. Each iteration proposes moving documents to the shard with the most of their
neighbours, then applies those moves subject to shard capacity. Isolated documents cannot affect the
edge cut, so they skip propagation and fill the remaining capacity at the end.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.joins import null_safe_join
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.storage.workspace import materialize

# Moves are accepted in buckets, which are collected to the driver and broadcast. These limits cap
# the number of buckets at 262,144 regardless of corpus size.
MAX_SHARDS = 256
_GAIN_LEVELS = 4
_BUCKETS_PER_LEVEL = 8_192
_MOVE_BUCKET_KEYS = ("shard", "wanted", "level", "ticket")
_BLOCKS_PER_TASK = 8


def build_edges_by_key(df: DataFrame, key: str) -> DataFrame:
    """Build an edge from each ``doc_id`` to ``neighbour``, the minimum id with the same ``key``."""
    keyed = df.select("doc_id", col(key).alias("key"))
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("neighbour"), count("*").alias("n")
    )
    edges = null_safe_join(keyed, groups.filter(col("n") > 1), ["key"], "inner")
    return edges.filter(col("doc_id") != col("neighbour")).select("doc_id", "neighbour")


def assign_shards(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int = 8,
    slack: float = 0.01,
    max_iterations: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position within the shard) to each row of ``nodes``.

    ``nodes`` must have ``doc_id`` and ``size``, with null sizes treated as 0. It is scanned several
    times, so it should be a narrow table. ``edges`` must have ``doc_id`` and ``neighbour``;
    duplicate edges, self-loops and unknown ids are ignored.

    No shard exceeds the mean size by more than the fraction ``slack`` or one document, and every
    move reduces the edge cut. Slots are ordered by a hash of the id, giving each shard a
    deterministic pseudorandom order. Duplicate rows and rows with null ids each get their own slot.

    Existing ``shard`` and ``slot`` columns are overwritten, and all other columns pass through
    unchanged. Empty input returns an empty DataFrame.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be from 1 to {MAX_SHARDS} shards")
    docs = nodes.select(
        "doc_id", zeroifnull("size").alias("size"), struct("*").alias("row")
    )
    total_size = docs.agg(sum_or_zero("size")).first()[0]
    assignments = _propagate_labels(
        docs, edges, shards, (1 + slack) * total_size / shards, max_iterations
    )

    docs = materialize(
        null_safe_join(docs, assignments.drop("size"), ["doc_id"]), "nodes"
    )
    is_unassigned = col("shard").isNull()
    isolated = _assign_by_capacity(
        docs.filter(is_unassigned),
        _remaining_capacity(_shard_loads(assignments, shards), total_size),
    )
    sharded = materialize(docs.filter(~is_unassigned).unionByName(isolated), "shards")
    with_slots = _with_prefix_sum(sharded, ["shard"], lit(1).cast("long"))
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("before"))
    )
    return with_slots.select(output_row.alias("row")).select("row.*")


def _propagate_labels(
    nodes: DataFrame,
    raw_edges: DataFrame,
    shards: int,
    capacity: float,
    max_iterations: int,
) -> DataFrame:
    """Run label propagation and return ``doc_id``, ``size`` and ``shard`` for linked documents.

    Stops when no move is accepted or after ``max_iterations``.
    """
    forward_edges = raw_edges.select("doc_id", "neighbour").filter(
        col("doc_id") != col("neighbour")
    )
    edges = materialize(
        forward_edges.union(forward_edges.select("neighbour", "doc_id")).distinct(),
        "edges",
    )
    linked = nodes.join(edges.select("doc_id").distinct(), "doc_id").groupBy("doc_id")
    linked = materialize(linked.agg(F.sum("size").alias("size")), "linked")
    mean_load = linked.agg(sum_or_zero("size")).first()[0] / shards
    assignments = materialize(
        _assign_by_capacity(linked, [mean_load] * shards), "placed"
    )

    for iteration in range(max_iterations):
        gain_level = least(floor(log2("gain")), lit(_GAIN_LEVELS - 1))
        num_salts = max(_BUCKETS_PER_LEVEL // shards**2, 1)
        salt = pmod(xxhash64("doc_id", lit(iteration)), lit(num_salts))
        moves = _drop_conflicting_moves(
            materialize(_propose_moves(assignments, edges), "wishes"), edges
        )
        moves = materialize(
            moves.withColumns({"level": gain_level, "ticket": salt}), "moves"
        )
        buckets = moves.groupBy(*_MOVE_BUCKET_KEYS).agg(F.sum("size").alias("size"))
        accepted = _enforce_capacity(
            buckets.collect(), _shard_loads(assignments, shards), capacity
        )
        if not accepted:
            break
        accepted = broadcast(
            nodes.sparkSession.createDataFrame(accepted, buckets.schema)
        )
        accepted_moves = moves.join(
            accepted, list(_MOVE_BUCKET_KEYS), "left_semi"
        ).select("doc_id", "wanted")
        with_moves = assignments.join(accepted_moves, "doc_id", "left")
        assignments = materialize(
            with_moves.select(
                "doc_id", "size", coalesce("wanted", "shard").alias("shard")
            ),
            "placed",
        )
    return assignments


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Propose moving each document to the shard with the most of its neighbours (``wanted``).

    Only moves with a positive ``gain`` in co-located neighbours are returned. A hash breaks ties.
    """
    neighbour_shards = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("wanted")
    )
    neighbour_counts = (
        null_safe_join(edges, neighbour_shards, ["neighbour"], "inner")
        .groupBy("doc_id", "wanted")
        .count()
    )
    best = F.max(struct("count", xxhash64("doc_id", "wanted"), "wanted"))
    local_count = sum_or_zero(when(col("wanted") == col("shard"), col("count")))
    return (
        neighbour_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            best["wanted"].alias("wanted"), (best["count"] - local_count).alias("gain")
        )
        .filter(col("gain") > 0)
    )


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-gain move of any two neighbours, which could otherwise just swap shards."""
    priority = struct(col("gain"), xxhash64("doc_id").alias("tie"))
    priorities = moves.select("doc_id", priority.alias("claim"))
    neighbour_priorities = priorities.select(
        col("doc_id").alias("neighbour"), col("claim").alias("rival")
    )
    conflicts = null_safe_join(
        null_safe_join(edges, neighbour_priorities, ["neighbour"], "inner"),
        priorities,
        ["doc_id"],
        "inner",
    )
    deferred_ids = (
        conflicts.filter(col("rival") > col("claim")).select("doc_id").distinct()
    )
    return moves.join(deferred_ids, "doc_id", "left_anti")


def _enforce_capacity(
    buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> list[Row]:
    """Accept all move buckets, then roll back the lowest-gain ones entering overloaded shards.

    Outgoing moves free up capacity, so full shards can still exchange documents.
    """
    limits = [max(load, capacity) for load in loads]
    projected_loads = list(loads)
    incoming = defaultdict(list)
    for bucket in sorted(
        buckets, key=lambda bucket: (-bucket.level, bucket.ticket, bucket.shard)
    ):
        incoming[bucket.wanted].append(bucket)
        projected_loads[bucket.shard] -= bucket.size
        projected_loads[bucket.wanted] += bucket.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while projected_loads[shard] > limits[shard] and incoming[shard]:
            bucket = incoming[shard].pop()
            projected_loads[bucket.shard] += bucket.size
            projected_loads[shard] -= bucket.size
            shards_to_check.append(bucket.shard)
    return [bucket for accepted in incoming.values() for bucket in accepted]


def _shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _remaining_capacity(loads: Sequence[int], total_size: int) -> list[float]:
    """Return how much to add to each shard to reach ``total_size`` evenly (water-filling)."""
    sorted_loads = sorted(loads)
    while len(sorted_loads) > 1 and sorted_loads[-1] * len(sorted_loads) > total_size:
        total_size -= sorted_loads.pop()
    return [max(total_size / len(sorted_loads) - load, 0) for load in loads]


def _assign_by_capacity(df: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Assign ``shard`` by splitting cumulative row size into ranges of the given ``capacities``."""
    midpoint = col("before") + col("size") / 2
    bounds = lit([float(bound) for bound in accumulate(capacities)])
    shard = least(
        size(F.filter(bounds, lambda bound: bound <= midpoint)),
        lit(len(capacities) - 1),
    )
    return (
        _with_prefix_sum(df, [], col("size")).withColumn("shard", shard).drop("before")
    )


def _with_prefix_sum(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per key, in hash order."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = shiftright("order", 64 - (_BLOCKS_PER_TASK * num_partitions).bit_length())
    with_sort_key = df.withColumn("order", xxhash64("doc_id", "size", *keys))
    summed = scan(
        with_sort_key,
        keys,
        "order",
        block,
        earlier={"before": RunningAggregate(F.sum, value)},
    )
    return summed.withColumn("before", zeroifnull("before")).drop("order")
