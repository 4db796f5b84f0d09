"""Cache dependency graph analysis, based on the upstream host and cache group lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from minutemill import cdn
from minutemill.functions.responses import is_hit
from minutemill.operators.graph import (
    connected_components,
    dependent_totals,
    resolve_roots,
)
from minutemill.operators.joins import null_safe_join
from minutemill.operators.lookups import lookup_table
from minutemill.operators.points import is_metric
from minutemill.storage.workspace import materialize


def _parent_edges(mappings: DataFrame) -> DataFrame:
    return materialize(
        lookup_table(mappings, cdn.HOST_UPSTREAM_LOOKUP).toDF("node", "parent"), "edges"
    )


def upstream_chains(mappings: DataFrame) -> DataFrame:
    """Resolve each host's root cache and hop count, flagging chains that end in a cycle."""
    return resolve_roots(_parent_edges(mappings)).select(
        col("node").alias("phn"),
        col("parent").alias("upstream"),
        col("root").alias("root_host"),
        col("hops").cast("int"),
        "loops",
    )


def blast_radius(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Count each parent cache's direct and transitive dependents and their cache misses."""
    edges = _parent_edges(mappings)
    cache_misses = (
        points.filter(is_metric(cdn.CACHE_RESULT_COUNT) & ~is_hit())
        .groupBy(col("phn").alias("node"))
        .agg(F.sum("value_long").alias("weight"))
    )
    child_counts = (
        edges.filter(col("node") != col("parent"))
        .groupBy(col("parent").alias("node"))
        .agg(count("*").alias("direct_dependents"))
    )
    return (
        dependent_totals(edges, cache_misses)
        .join(child_counts, "node")
        .select(
            col("node").alias("phn"),
            "dependents",
            "direct_dependents",
            col("max_hops").cast("int"),
            col("dependent_weight").alias("dependent_misses"),
        )
    )


def host_pools(lookup_changelog: DataFrame) -> DataFrame:
    """Assign each host to a pool: a connected component of cache groups linked by host moves."""
    memberships = materialize(
        lookup_table(lookup_changelog, cdn.HOST_GROUP_LOOKUP).dropna().distinct(),
        "links",
    )
    hosts = memberships.groupBy("phn").agg(
        F.min("cachegroup").alias("first_group"), count("*").alias("own_groups")
    )
    # Linking each of a host's groups to its first group connects them without all-pairs edges.
    group_edges = (
        null_safe_join(memberships, hosts, ["phn"])
        .filter(col("cachegroup") != col("first_group"))
        .select(col("cachegroup").alias("high"), col("first_group").alias("low"))
    )
    non_root_groups = connected_components(group_edges).toDF("first_group", "pool")
    pool_assignments = null_safe_join(hosts, non_root_groups, ["first_group"]).select(
        "phn", coalesce("pool", "first_group").alias("pool"), "own_groups"
    )
    pool_sizes = (
        pool_assignments.unionByName(non_root_groups, allowMissingColumns=True)
        .groupBy("pool")
        .agg(
            count("phn").alias("pool_hosts"),
            (count("first_group") + 1).alias("pool_groups"),
        )
    )
    return null_safe_join(pool_assignments, pool_sizes, ["pool"]).select(
        "phn", "pool", "pool_hosts", "pool_groups", "own_groups"
    )
