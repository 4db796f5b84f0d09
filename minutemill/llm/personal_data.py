"""Detects PII by format, then bootstraps context patterns from those matches to detect more.

Email addresses, IP addresses, card numbers and international phone numbers are the seeds. The words
around each identifier-like token are its patterns, and patterns and distinct identifiers form a
bipartite graph. Each pass selects the patterns whose labelled identifiers agree on one kind and
propagates that kind to their unlabelled identifiers, which become evidence for further patterns in
the next pass (Agichtein and Gravano, "Snowball", 2000). Texts are read once, and identifiers are
stored only as hashes.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    product,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from minutemill.llm.mentions import PII_KINDS, context_patterns, find_mentions
from minutemill.llm.texts import HASH_SEED, Chunks, map_text_partitions
from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize

_MENTIONS_TYPE = "array<struct<kind string, start int, end int, instance long, patterns array<string>>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a context pattern is trusted.

    A pattern's confidence is the evidence for its top kind divided by its total evidence. Each
    identifier of unknown kind adds ``unknown_weight`` to the denominator. ``doubt`` is a smoothing
    term, also added to the denominator, so a few chance matches cannot make a pattern trusted.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    doubt: float = 1.0
    max_passes: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicates and null ids.

    A span has a ``start`` and exclusive ``end`` in code points, a ``kind``, a ``confidence``, and a
    ``learned`` flag that is set if it was not recognised by format. Spans are sorted by start, then
    in ``PII_KINDS`` order. ``seeds`` can supply additional known identifiers by ``kind`` and
    ``value``. An identifier counts once per pattern, however often it occurs. Ties in evidence go
    to the kind that sorts last.

    Texts are searched in full, and a null or empty text has no spans. Other columns are ignored
    regardless of their names. Empty input produces empty output.
    """
    row_id = monotonically_increasing_id().alias("row")
    mentions_col = map_text_partitions(_extract_mentions, _MENTIONS_TYPE).alias(
        "mentions"
    )
    doc_mentions = materialize(
        docs.select("doc_id", mentions_col).select("*", row_id), "mentions"
    )
    mentions = doc_mentions.select("row", inline("mentions"))

    labelled = mentions.select("instance", "kind")
    if seeds is not None:
        labelled = labelled.union(
            seeds.dropna(subset="value").select(xxhash64("value"), "kind")
        )
    labelled = _best_kind(
        labelled.dropna().withColumn("confidence", lit(1.0)), "instance"
    )
    graph = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    labelled = _propagate_kinds(
        materialize(graph, "patterns"), materialize(labelled, "seeds"), bootstrap
    )

    candidates = mentions.filter(col("kind").isNull()).select(
        "row", "start", "end", "instance"
    )
    learned_spans = (
        null_safe_join(candidates, labelled, ["instance"], "inner")
        .groupBy("row")
        .agg(
            collect_list(struct("kind", "start", "end", "confidence")).alias("learned")
        )
    )
    return doc_mentions.join(learned_spans, "row", "left").select(
        "doc_id", _sorted_spans().alias("spans")
    )


def _extract_mentions(pieces: Chunks) -> Chunks:
    def build_mention(text: str, kind: str | None, start: int, end: int) -> tuple:
        digest = xxhash.xxh64_digest(text[start:end].encode(), HASH_SEED)
        instance = int.from_bytes(digest, signed=True)
        return kind, start, end, instance, context_patterns(text, start, end)

    for texts in pieces:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, "[0-9@]"), texts, ""
        ).to_pylist()
        mentions = [
            [build_mention(text, *span) for span in find_mentions(text)]
            for text in prefiltered
        ]
        yield pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))


def _propagate_kinds(
    graph: DataFrame, labelled: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Iteratively extend ``labelled`` with the identifiers matched by trusted patterns."""
    noisy_or = F.round(1 - product(1 - col("confidence")), 6).alias("confidence")
    for _ in range(bootstrap.max_passes):
        edges = null_safe_join(graph, labelled, ["instance"])
        unlabelled = edges.filter(col("kind").isNull()).select("instance", "pattern")
        predictions = null_safe_join(
            unlabelled, _trusted_patterns(edges, bootstrap), ["pattern"], "inner"
        )
        newly_labelled = _best_kind(
            predictions.groupBy("instance", "kind").agg(noisy_or), "instance"
        )
        newly_labelled = materialize(newly_labelled, "identifiers")
        if newly_labelled.isEmpty():
            break
        labelled = labelled.unionByName(newly_labelled)
    return labelled


def _trusted_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    weight = coalesce("confidence", lit(bootstrap.unknown_weight))
    best = F.max(when(col("kind").isNotNull(), struct("evidence", "kind")))
    confidence = F.round(best["evidence"] / (F.sum("evidence") + bootstrap.doubt), 6)
    return (
        edges.groupBy("pattern", "kind")
        .agg(F.sum(weight).alias("evidence"))
        .groupBy("pattern")
        .agg(best["kind"].alias("kind"), confidence.alias("confidence"))
        .filter(col("confidence") >= bootstrap.min_confidence)
    )


def _best_kind(predictions: DataFrame, key: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return predictions.groupBy(key).agg(best).select(key, "best.*")


def _sorted_spans() -> Column:
    def build_span(mention: Column, confidence: Column, is_learned: bool) -> Column:
        return struct(
            mention["start"].alias("start"),
            array_position(lit(list(PII_KINDS)), mention["kind"]).alias("order"),
            mention["end"].alias("end"),
            mention["kind"].alias("kind"),
            confidence.alias("confidence"),
            lit(is_learned).alias("learned"),
        )

    format_matches = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    format_spans = transform(
        format_matches, lambda mention: build_span(mention, lit(1.0), False)
    )
    learned_spans = transform(
        "learned", lambda mention: build_span(mention, mention["confidence"], True)
    )
    spans = sort_array(concat(format_spans, coalesce(learned_spans, array())))
    return transform(spans, lambda span: span.dropFields("order"))
