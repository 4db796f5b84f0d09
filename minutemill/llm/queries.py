"""Predefined queries that run each operator on the ``documents`` table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from minutemill.llm.byte_bpe import BytePairCoder, encode_texts
from minutemill.llm.exact_dedup import exact_duplicate_groups
from minutemill.llm.language import identify_languages, train_language_model
from minutemill.llm.mentions import PII_KINDS
from minutemill.llm.mixing import allocate_copies, assign_round_robin_weights
from minutemill.llm.personal_data import find_personal_data
from minutemill.llm.sharding import assign_shards, build_edges_by_key
from minutemill.llm.simhash import near_duplicate_groups
from minutemill.llm.tables import in_fold, read_documents, read_labels
from minutemill.llm.token_counts import PieceAutomaton, count_tokens, load_word_pieces
from minutemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from minutemill.sources.tables import ensure_parallelism
from minutemill.storage.workspace import materialize

SOURCE_WEIGHTS = (1, 2, 3)
# Holdout fold for each classifier, as (fold index, number of folds).
_TOXICITY_HOLDOUT_FOLD = (1, 3)
_LANGUAGE_HOLDOUT_FOLD = (2, 4)

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM squeezed WINDOW copies AS (PARTITION BY content)
"""


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, folder), "doc_id")


def _vocabulary_path(filename: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BytePairCoder:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return BytePairCoder.load(_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def train_default_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``folder``, holding out one third."""
    train_labels = read_labels(spark, folder).filter(~in_fold(*_TOXICITY_HOLDOUT_FOLD))
    return train_toxicity_model(read_documents(spark, folder), train_labels)


def token_digests() -> list[Column]:
    """Return audit columns: ``n_tokens`` and SHA-256 digests of ``token_ids`` and ``decoded``."""
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout fold."""
    scored = score_toxicity(
        _load_documents(spark, folder), train_default_toxicity_model(spark, folder)
    )
    held_out = in_fold(*_TOXICITY_HOLDOUT_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover only pattern-matched spans. In ``spans``, kinds inferred
    from context are prefixed with ``likely_``.
    """

    def format_span(span: Column) -> Column:
        kind = concat(when(span["learned"], "likely_").otherwise(""), span["kind"])
        return concat_ws(":", kind, span["start"], span["end"])

    def count_spans(kind: str) -> Column:
        matches = F.filter("base", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    return (
        find_personal_data(_load_documents(spark, folder))
        .withColumn("base", F.filter("spans", lambda span: ~span["learned"]))
        .select(
            "doc_id",
            *map(count_spans, PII_KINDS),
            sha2(array_join(transform("base", format_span), ","), 256).alias(
                "base_sha256"
            ),
            array_join(transform("spans", format_span), ",").alias("spans"),
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 4."""
    groups = near_duplicate_groups(_load_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    encoded = encode_texts(_load_documents(spark, folder), tokenizer, round_trip=True)
    return encoded.select("doc_id", *token_digests())


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard may reassign
    any document.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_documents(spark, folder).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    nodes = materialize(doc_metadata, "documents")
    return assign_shards(
        nodes.drop("digest"), build_edges_by_key(nodes, "digest")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose text is identical after whitespace normalisation."""
    groups = exact_duplicate_groups(_load_documents(spark, folder))
    return groups.withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, folder)
    held_out = in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece matching and a 32k vocabulary."""
    vocabulary = load_word_pieces(
        _vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(_load_documents(spark, folder), PieceAutomaton(vocabulary))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, folder)
    sampled_words = (col("size") * col("copies")).alias("taken")
    allocations = allocate_copies(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
