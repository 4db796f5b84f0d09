"""Training corpus pipeline: toxicity filtering, exact and near deduplication, mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last return unmodified rows of ``docs`` and preserve extra columns of any name.
Null text is treated as empty, long text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from minutemill.llm import queries
from minutemill.llm.byte_bpe import encode_texts
from minutemill.llm.exact_dedup import drop_exact_duplicates
from minutemill.llm.mixing import assign_round_robin_weights, mix_sources
from minutemill.llm.simhash import drop_near_duplicates
from minutemill.llm.tables import read_documents
from minutemill.llm.toxicity import drop_toxic
from minutemill.sources.tables import ensure_parallelism
from minutemill.storage.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, classified on text alone by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        ensure_parallelism(docs, "doc_id"),
        queries.train_default_toxicity_model(spark, sf_dir),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest ID.

    Duplicates of that row and rows with a null ID are also dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest ID in each SimHash connected component.

    Duplicates of that row and rows with a null ID are also dropped.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs, "doc_id"), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document IDs.

    The null source sorts last. Duplicate rows count individually and are kept or dropped together.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and their digests for every row, including duplicates and null IDs."""
    encoded = encode_texts(
        ensure_parallelism(docs, "doc_id"),
        queries.load_default_tokenizer(),
        round_trip=True,
    )
    return encoded.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
