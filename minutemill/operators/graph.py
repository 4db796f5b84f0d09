"""Graph traversals over self-referencing lookups, such as host to parent host.

Pointer jumping doubles the distance covered in each iteration, so a path of n edges needs about
log2(n) iterations, each with at most a few rows per node. Every iteration is materialized to shared
storage, so query plans stay short and a lost executor costs at most the current iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from minutemill.functions.clock import floor_div
from minutemill.operators.joins import null_safe_join
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.storage.workspace import materialize

_MEMBERS_PER_BLOCK = 65_536


def _materialize_iteration(df: DataFrame, is_active: Column) -> tuple[DataFrame, int]:
    """Materialize an iteration's result, counting rows matching ``is_active`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(is_active).alias("rows")), "graph"
    )
    return materialized, observation.get["rows"]


def _with_next_walk(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Add an ``onward`` struct holding the walk that starts at each row's ``reached`` node."""
    next_walks = all_walks.select(
        col("node").alias("reached"), struct("*").alias("onward")
    )
    return null_safe_join(walks, next_walks, ["reached"])


def _walk_parents(edges: DataFrame, around_loops: bool) -> DataFrame:
    """Follow each node's parent pointers until the walk has ``ended`` or a cycle is detected.

    Each walk tracks the node ``reached`` after ``hops`` edges, the minimum node visited (``least``)
    and the ``distance`` to it. With ``around_loops``, a cyclic walk continues until it covers its
    whole cycle, which is guaranteed after as many steps as there are cyclic walks.
    """
    ended, hops = col("ended"), col("hops")
    walks = edges.withColumns(
        {
            "reached": col("parent"),
            "hops": lit(1).cast("long"),
            "ended": lit(False),
            "least": col("node"),
            "distance": lit(0).cast("long"),
        }
    )
    has_new_min = col("onward.least") < col("least")
    updates = {
        "reached": coalesce("onward.reached", "reached"),
        "hops": hops + zeroifnull("onward.hops"),
        "ended": coalesce("onward.ended", lit(True)),
        "least": least("least", "onward.least"),
        "distance": coalesce(
            when(has_new_min, hops + col("onward.distance")), "distance"
        ),
    }
    # Every active acyclic walk has a suffix that ends in the next iteration, so if no walk ends
    # in an iteration, only cyclic walks remain.
    steps = 1
    prev_active_count = -1
    active_count = None
    while active_count not in (0, prev_active_count) or (
        around_loops and steps < active_count
    ):
        extended = (
            _with_next_walk(walks.filter(~ended), walks)
            .withColumns(updates)
            .drop("onward")
        )
        steps, prev_active_count = 2 * steps, active_count
        walks, active_count = _materialize_iteration(
            extended.unionByName(walks.filter(ended)), ~ended
        )
    return walks


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each ``node`` in ``edges``, where each node has a single ``parent``.

    Adds ``root``, ``hops`` and a ``loops`` flag; the first two are null if the walk enters a cycle.
    """
    ended = col("ended")
    return _walk_parents(edges, around_loops=False).select(
        "node",
        "parent",
        when(ended, col("reached")).alias("root"),
        when(ended, col("hops")).alias("hops"),
        (~ended).alias("loops"),
    )


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle and its ``distance`` to the cycle's minimum node, ``loop``."""
    cyclic_walks = _walk_parents(edges, around_loops=True).filter(~col("ended"))
    cycle_nodes = cyclic_walks.select(col("reached").alias("node")).distinct()
    return cyclic_walks.join(cycle_nodes, "node").select(
        "node", col("least").alias("loop"), "distance"
    )


def _subtree_totals(forest: DataFrame) -> DataFrame:
    """Compute ``size``, ``weight`` and ``height`` of each node's subtree, including the node."""
    totals = forest.select(
        "node",
        col("parent").alias("reached"),
        lit(1).cast("long").alias("size"),
        "weight",
        lit(0).cast("long").alias("height"),
    )
    # Each node holds totals for descendants fewer than `steps` levels below it, and propagates
    # them to the ancestor exactly `steps` levels above it.
    has_ancestor = col("reached").isNotNull()
    steps, active_count = 1, None
    while active_count != 0:
        active_nodes = totals.filter(has_ancestor)
        contributions = active_nodes.select(
            col("reached").alias("node"),
            "size",
            "weight",
            (col("height") + steps).alias("height"),
        )
        next_ancestors = _with_next_walk(active_nodes, active_nodes).select(
            "node", "onward.reached"
        )
        merged = (
            totals.drop("reached")
            .unionByName(contributions)
            .unionByName(next_ancestors, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("reached").alias("reached"),
                F.sum("size").alias("size"),
                F.sum("weight").alias("weight"),
                F.max("height").alias("height"),
            )
        )
        totals, active_count = _materialize_iteration(merged, has_ancestor)
        steps *= 2
    return totals.drop("reached")


def _cycle_totals(cycle_members: DataFrame) -> DataFrame:
    """For each cycle member, combine the totals of all subtrees rooted on its cycle."""
    distance = col("distance")
    cycles = cycle_members.groupBy("loop").agg(
        count("*").alias("length"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
    )
    max_depth = RunningAggregate(F.max, col("height") + distance)
    depths = scan(
        cycle_members.drop("size", "weight"),
        ["loop"],
        "distance",
        floor_div(distance, _MEMBERS_PER_BLOCK),
        earlier={"ahead": max_depth},
        later={"behind": max_depth},
    )
    # Subtrees downstream of a member reach it only by wrapping around the cycle.
    height = greatest(
        "height", col("behind") - distance, col("ahead") + col("length") - distance
    )
    return null_safe_join(depths, cycles, ["loop"]).select(
        "node", "size", "weight", height.alias("height")
    )


def dependent_totals(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate the transitive dependents of each ``node`` that has any.

    ``dependents`` is their count, ``dependent_weight`` the sum of their ``weight`` in ``weights``
    and ``max_hops`` the distance from the farthest one. The transitive closure is never built.
    """
    cycle_members = find_cycle_members(edges)
    nodes = (
        edges.unionByName(
            edges.select(col("parent").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    is_off_cycle = col("loop").isNull()
    forest = materialize(
        nodes.join(cycle_members, "node", "left")
        .join(weights, "node", "left")
        .withColumns(
            {
                "parent": when(is_off_cycle, col("parent")),
                "weight": zeroifnull("weight"),
            }
        ),
        "forest",
    )
    node_attrs = forest.select(
        "node", "loop", "distance", col("weight").alias("own_weight")
    )
    subtrees = _subtree_totals(forest).join(node_attrs.drop("own_weight"), "node")
    totals = subtrees.filter(is_off_cycle).drop("loop", "distance")
    return (
        totals.unionByName(_cycle_totals(subtrees.filter(~is_off_cycle)))
        .filter(col("size") > 1)
        .join(node_attrs, "node")
        .select(
            "node",
            (col("size") - 1).alias("dependents"),
            (col("weight") - col("own_weight")).alias("dependent_weight"),
            col("height").alias("max_hops"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-leader ``node`` to its ``leader``, the minimum node in its connected component.

    Each edge connects a ``high`` node to a smaller ``low`` one. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    neither of which increases the edge count.
    """

    def find_min_neighbours(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))

    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        large_star = null_safe_join(
            edges, find_min_neighbours(edges, "low"), ["low"]
        ).select("high", coalesce("least", "low").alias("low"))
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        small_star = null_safe_join(
            large_star, find_min_neighbours(large_star, "high"), ["high"]
        ).select(new_high.alias("high"), col("least").alias("low"))
        edges = materialize(small_star.distinct(), "links")
    return edges.select(col("high").alias("node"), col("low").alias("leader"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    violates_star = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
