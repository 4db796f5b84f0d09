"""Working folders under ``spark.checkpoint.dir``, which outlive any executor."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from minutemill.session import default_settings, is_local

_WRITERS_PER_GROUP = 16
# Allow AQE to coalesce small partitions and split large ones in cached plans too.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="minutemill-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/minutemill/runs/{label}-{uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def cluster_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by ``columns`` so that a partitioned write produces few files.

    Salting spreads each group across a few writer tasks, and AQE splits any remaining skew. Doubles
    are excluded from the salt because floating-point sums can differ between task retries.
    """
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "bigint", "timestamp")
    ]
    salt = pmod(xxhash64(*columns, *stable_cols), lit(_WRITERS_PER_GROUP))
    return (
        rows.withColumn("_salt", salt)
        .hint("rebalance", *columns, "_salt")
        .drop("_salt")
    )


def write_clustered(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like :func:`write_table`, but first cluster rows that a shuffle has spread across tasks."""
    return write_table(cluster_by(rows, partition_by), path, partition_by)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing a table to the shared directory.

    Unlike a cached or checkpointed plan, a table has accurate size statistics, so Spark can tell
    whether it is small enough to broadcast.
    """
    return write_table(rows, new_folder(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
