"""Cache topology derived from the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from minutemill.analytics import topology
from minutemill.sources.stores import ArchiveStore


def resolve_upstream_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host's parent chain to its top-tier cache, and detect forwarding loops."""
    return topology.upstream_chains(ArchiveStore(spark, data_dir).mappings())


def upstream_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts and cache misses that would be affected if a parent cache failed."""
    store = ArchiveStore(spark, data_dir)
    return topology.blast_radius(store.live(), store.mappings())


def host_pool_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cache groups: pools whose totals no host move has changed."""
    return topology.host_pools(ArchiveStore(spark, data_dir).pairs())
