"""Migrates a search index to stable document IDs that exclude lookup-derived tags.

An ID that includes the cache group changes when a host moves to another group, so the next export
duplicates each of that host's documents. Stable IDs prevent these duplicates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from minutemill import cdn
from minutemill.functions.series import tag_map
from minutemill.operators.render import point_id
from minutemill.storage.workspace import write_table


class Migration(NamedTuple):
    """The documents to load, and the IDs to delete afterwards."""

    index: DataFrame
    ids_to_delete: DataFrame


def _stable_id() -> Column:
    return point_id(tag_map(cdn.TAGS))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each point's latest document, with its ``stable_id`` and the latest non-null note."""
    order_cols = ("indexed_at", "doc_id")
    other_cols = [
        name
        for name in documents.columns
        if name not in (*cdn.POINT, *order_cols, "note")
    ]
    note_order = when(col("note").isNotNull(), struct(*order_cols))
    return (
        documents.groupBy(*cdn.POINT)
        .agg(
            F.max(struct(*order_cols, *other_cols)).alias("survivor"),
            max_by("note", note_order).alias("note"),
            count("*").alias("copies"),
        )
        .select(
            _stable_id().alias("stable_id"), *cdn.POINT, "survivor.*", "note", "copies"
        )
        .withColumnRenamed("doc_id", "former_id")
    )


def migrate_index(documents: DataFrame, output_dir: str) -> Migration:
    """Write the deduplicated index and the obsolete IDs, excluding IDs that are already stable."""
    obsolete_ids = documents.filter(col("doc_id") != _stable_id()).select("doc_id")
    return Migration(
        write_table(get_latest_documents(documents), f"{output_dir}/index"),
        write_table(obsolete_ids, f"{output_dir}/ids_to_delete"),
    )
