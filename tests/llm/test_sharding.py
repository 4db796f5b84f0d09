"""Tests for sharding: balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from minutemill.llm import queries
from minutemill.llm.sharding import assign_shards, build_edges_by_key
from tests.llm.corpus import load_sample_texts
from tests.support import create_df

NODES = "doc_id bigint, size bigint, key string"
LINKS = "doc_id bigint, neighbour bigint"


def assert_shards_balanced_and_contiguous(
    rows, num_shards: int, tolerance: float = 0.01
) -> None:
    loads, slots = Counter(), defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean_load = loads.total() / num_shards
    max_doc_size = max(row.size for row in rows)
    assert sorted(loads) == list(range(num_shards))
    assert max(loads.values()) <= mean_load + max(tolerance * mean_load, max_doc_size)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_more_passes_reduce_edge_cut_on_planted_communities(spark):
    rng = random.Random(2)
    nodes = create_df(
        spark, NODES, [(node, rng.randrange(1, 20), None) for node in range(800)]
    )
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(2)
    ]
    edges += [(0, 0), (1, None), (2, 99_999)]

    def count_cut_edges(num_passes: int) -> int:
        rows = assign_shards(
            nodes, create_df(spark, LINKS, edges), 4, 0.05, num_passes
        ).collect()
        assert_shards_balanced_and_contiguous(rows, 4, 0.05)
        shard_by_id = {row.doc_id: row.shard for row in rows}
        return sum(
            shard_by_id[a] != shard_by_id[b] for a, b in edges if b in shard_by_id
        )

    initial_cut, early_cut, final_cut = map(count_cut_edges, (0, 2, 10))

    assert final_cut < early_cut < initial_cut and final_cut < 0.3 * initial_cut


def test_hot_key_fills_shard_without_exceeding_capacity(spark):
    keys = ["hot" if node % 3 == 0 else f"single {node}" for node in range(6000)]
    nodes = create_df(spark, NODES, [(node, 10, key) for node, key in enumerate(keys)])
    edges = build_edges_by_key(nodes, "key")

    rows = assign_shards(nodes, edges).collect()

    assert edges.count() == 1999
    assert_shards_balanced_and_contiguous(rows, 8)
    assert (
        max(Counter(row.shard for row in rows if row.key == "hot").values())
        > 0.97 * 750
    )


def test_overwrites_existing_shard_column_and_validates_shard_count(spark):
    nodes = create_df(
        spark, "doc_id bigint, size bigint, shard string", [(1, None, "old")]
    )
    edges = create_df(spark, LINKS, [])

    assert assign_shards(nodes, edges, shards=1).collect() == [(1, None, 0, 0)]
    with pytest.raises(ValueError, match="shards"):
        assign_shards(nodes, edges, shards=0)


def test_sample_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir):
    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(sample_dir).items()
    }

    rows = queries.balanced_shards(spark, sample_dir).collect()

    assert_shards_balanced_and_contiguous(rows, 8)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
