"""Filter documents using per-id deduplication decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each ``doc_id`` marked ``kept``.

    ``decisions`` must have a row for every row of ``docs`` with a non-null id. Rows that share an
    id are treated as one document, and the row whose text sorts first is kept. Only dropped or
    duplicate ids are joined back, so no text is shuffled as long as that table is small enough for
    Spark to broadcast.
    """
    per_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(
        per_id.filter(~col("kept") | (col("n") > 1)).drop("n"), "dropped"
    )
    docs_with_id = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = docs_with_id.join(affected_ids, "doc_id", "left_anti")
    if not (duplicate_ids := affected_ids.filter("kept").select("doc_id")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        ranked = null_safe_join(
            docs_with_id, duplicate_ids, ["doc_id"], "inner"
        ).withColumn("place", row_number)
        deduplicated = deduplicated.unionByName(
            ranked.filter(col("place") == 1).drop("place")
        )
    return deduplicated.select("row.*")
