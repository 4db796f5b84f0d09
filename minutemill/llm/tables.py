"""Readers for a corpus's Parquet tables, using explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from ``folder``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``labels`` table, which covers a subset of the documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{folder}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``. Uses CRC32 so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
