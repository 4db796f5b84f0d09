"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from minutemill.llm.covering import select_cheapest_code, find_spanning_edges
from minutemill.llm.survivors import apply_dedup_decisions
from minutemill.llm.texts import Chunks, as_bytes, map_text_partitions, shingle_hashes
from minutemill.operators.graph import connected_components
from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASHES_PER_BATCH = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text``, or 0 if it has no words.

    Each bit is set if it is set in more than half of the shingle hashes.
    """

    def majority_vote(hashes: np.ndarray) -> np.ndarray:
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)

    def compute_fingerprints(chunks: Chunks) -> Chunks:
        for texts in map(as_bytes, chunks):
            hashes = (shingle_hashes(text_bytes, shingle_words) for text_bytes in texts)
            yield pa.array(np.concatenate(list(map(majority_vote, hashes))))

    return map_text_partitions(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row with a non-null id.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. Texts with no words get no special treatment, and
    duplicate rows are preserved. Texts are read once and never shuffled, and fingerprints are
    deduplicated before comparison.

    Texts are not truncated, and null or empty text has fingerprint 0. A tie in the majority vote
    sets that bit to 0. Other columns are ignored regardless of name. Empty input returns an empty
    DataFrame.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs_with_id.select(col("doc_id").cast("long"), fingerprint), "simhash"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points"
    )

    edges = find_spanning_edges(
        nodes, max_distance, select_cheapest_code(nodes.count(), max_distance)
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("leader", "node").alias("component_id")
    )
    return null_safe_join(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the minimum id in each component, unchanged. Null ids are dropped."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return apply_dedup_decisions(
        docs, groups.withColumn("kept", col("doc_id") == col("component_id"))
    )
