"""Exact deduplication that compares full texts, so hash collisions cannot merge distinct ones.

Deduplication runs in two Patricia trie passes. Each task first reduces its own duplicates to one
representative (``owner``) per text, so even a text that makes up a third of the corpus is shuffled
only once per task. The representatives are then partitioned by length and content hash, and a
second trie selects the one with the smallest id for each text.

A trie key is the hash followed by the text, and Spark sorts by hash, spilling as needed. Texts with
the same hash therefore form one subtree and arrive together. A trie that exceeds its memory limit
flushes its completed subtrees to the task's output, so tasks need no spill files of their own.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, regexp_replace, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutemill.llm.patricia import PatriciaTrie, Terminal
from minutemill.llm.survivors import apply_dedup_decisions
from minutemill.storage.workspace import materialize

MAX_TRIE_BYTES = 8 << 20

_CANDIDATE_SCHEMA = (
    "digest string, doc_id long, copies long, content binary, owner long"
)
_DECISION_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, digest string"
)
_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 << 20


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, r"[\t-\r]\s*+| \s++", " ")


def exact_duplicate_groups(
    docs: DataFrame,
    content: Column | None = None,
    content_hash: Callable[[Column], Column] = lambda content: sha2(content, 256),
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row with an id.

    Rows are grouped by ``content``, which defaults to :func:`normalize_whitespace`. ``keep_id`` is
    the smallest id in the group. Repeated rows are each returned and counted, and exactly one row
    per group is marked ``kept``. ``digest`` is the hex string returned by ``content_hash``.

    Texts are compared in full, and null is treated as empty. Other columns are ignored regardless
    of their names. Empty input produces empty output.
    """
    dedup_key = coalesce(
        normalize_whitespace() if content is None else content, lit("")
    ).cast("binary")
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), lit(1).alias("copies"), dedup_key.alias("content")
    )
    hashed = texts.select(content_hash(col("content")).alias("digest"), "*")
    candidates = _map_partitions(
        hashed.sortWithinPartitions("digest"),
        lambda rows: _deduplicate_locally(rows, trie_bytes),
        _CANDIDATE_SCHEMA,
    )

    # Local duplicates carry no text, so they are spread across partitions by their own ids.
    is_local_duplicate = col("content").isNull()
    partitioned = candidates.repartition(
        coalesce(length("content"), "doc_id"), "digest"
    )
    decisions = _map_partitions(
        partitioned.sortWithinPartitions(when(~is_local_duplicate, col("digest"))),
        lambda rows: _resolve_candidates(rows, trie_bytes),
        _DECISION_SCHEMA,
    )
    return _propagate_decisions(materialize(decisions, "owners"))


def drop_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Drop rows with a null id."""
    return apply_dedup_decisions(docs, exact_duplicate_groups(docs, content))


def _group_by_content(
    rows: Iterable[tuple], trie_bytes: int
) -> Iterator[tuple[str, bytes, Terminal]]:
    """Yield (digest, content, terminal) per distinct content. ``rows`` must be sorted by digest."""
    trie = PatriciaTrie()

    def flush() -> Iterator[tuple[str, bytes, Terminal]]:
        for key, terminal in trie.spill():
            digest, _, content = key.partition(b" ")
            yield digest.decode(), content, terminal

    for digest, digest_rows in groupby(rows, lambda row: row[0]):
        for _, doc_id, copies, content, *_ in digest_rows:
            trie.insert(f"{digest} ".encode() + content, doc_id, copies)
        if trie.held_bytes > trie_bytes:
            yield from flush()
    yield from flush()


def _deduplicate_locally(rows: Iterable[tuple], trie_bytes: int) -> Iterator[tuple]:
    for digest, content, terminal in _group_by_content(rows, trie_bytes):
        yield digest, terminal.owner, terminal.copies, content, None
        yield from (
            (digest, doc_id, None, None, terminal.owner) for doc_id in terminal.others
        )


def _resolve_candidates(
    candidates: Iterable[tuple], trie_bytes: int
) -> Iterator[tuple]:
    """Group the representatives. Local duplicates pass through with ``owner`` as ``keep_id``."""
    for is_local_duplicate, rows in groupby(
        candidates, lambda row: row[-1] is not None
    ):
        if is_local_duplicate:
            yield from (
                (doc_id, owner, None, False, digest)
                for digest, doc_id, *_, owner in rows
            )
            continue
        for digest, _, group in _group_by_content(rows, trie_bytes):
            yield group.owner, group.owner, group.copies, True, digest
            yield from (
                (doc_id, group.owner, group.copies, False, digest)
                for doc_id in group.others
            )


def _propagate_decisions(decisions: DataFrame) -> DataFrame:
    """Join each representative's decision to its local duplicates, all from one input partition."""
    is_local_duplicate = col("group_size").isNull()
    representatives = decisions.where(~is_local_duplicate)
    groups = representatives.select(
        col("doc_id").alias("owner"), "digest", "keep_id", "group_size"
    )
    duplicates = decisions.where(is_local_duplicate).select(
        "doc_id", col("keep_id").alias("owner"), "digest", lit(False).alias("kept")
    )
    return representatives.unionByName(
        duplicates.join(groups.distinct(), ["owner", "digest"]).drop("owner")
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, emitting Arrow batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(buffer) == _BATCH_ROWS or buffer_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, schema)
