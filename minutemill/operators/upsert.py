"""Upsert by key, with the semantics of a partial document update in a search index."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from minutemill.operators.joins import null_safe_join


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``. Both must have at most one row per key.

    Non-null update fields overwrite existing values; all other columns are preserved. Adds an
    ``outcome`` column: ``inserted``, ``updated``, ``unchanged`` or, without an update, ``kept``.
    """
    update_aliases = {
        name: f"_new_{name}" for name in updates.columns if name not in keys
    }
    joined = null_safe_join(
        target.withColumn("_stored", lit(True)),
        updates.withColumnsRenamed(update_aliases).withColumn("_sent", lit(True)),
        keys,
        "full",
    )
    merged = {name: coalesce(alias, name) for name, alias in update_aliases.items()}
    equality_checks = (value.eqNullSafe(col(name)) for name, value in merged.items())
    outcome = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_sent").isNull(), "kept")
        .when(reduce(and_, equality_checks, lit(True)), "unchanged")
        .otherwise("updated")
    )
    columns = (merged.get(name, col(name)).alias(name) for name in target.columns)
    return joined.select(*columns, outcome.alias("outcome"))
