"""Tests for SimHash and covering-code anchors against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from minutemill.llm import queries
from minutemill.llm.covering import (
    GOLAY,
    HAMMING,
    select_cheapest_code,
    find_spanning_edges,
)
from minutemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS_WITH_ID,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    load_sample_texts,
)
from tests.support import get_final_plan, create_df, collect_sorted_rows


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_reference_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def cluster_by_brute_force(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_reference_components(fingerprints, edges)


def create_fingerprints_df(spark, fingerprints: dict[int, int]):
    signed_rows = [
        (node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()
    ]
    return create_df(spark, "node bigint, fingerprint bigint", signed_rows)


def flip_random_bits(
    rng: random.Random, bits: int, count: int, positions=range(64)
) -> int:
    return bits ^ sum(1 << position for position in rng.sample(positions, count))


@pytest.mark.parametrize(
    ("code", "max_distance"),
    [(GOLAY, 1), (GOLAY, 4), (GOLAY, 6), (HAMMING, 3), (HAMMING, 4)],
)
def test_anchors_connect_pairs_at_max_distance_but_not_beyond(
    spark, code, max_distance
):
    rng, values = random.Random(max_distance), set()
    for _ in range(400):
        centre = rng.getrandbits(64)
        values |= {
            centre,
            *(flip_random_bits(rng, centre, max_distance + extra) for extra in (0, 1)),
        }
    fingerprints = dict(enumerate(values))

    edges = collect_sorted_rows(
        find_spanning_edges(
            create_fingerprints_df(spark, fingerprints), max_distance, code
        )
    )

    assert find_reference_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, max_distance
    )


def test_dense_clusters_keep_components_when_tiled_and_avoid_emitting_all_pairs(spark):
    rng = random.Random(3)
    values = {flip_random_bits(rng, 0, 2) for _ in range(600)}
    values |= {flip_random_bits(rng, 2**64 - 1, 6, range(23, 46)) for _ in range(150)}
    fingerprints = dict(enumerate(values))

    untiled_edges = collect_sorted_rows(
        find_spanning_edges(create_fingerprints_df(spark, fingerprints), 4, GOLAY)
    )
    tiled_edges = collect_sorted_rows(
        find_spanning_edges(
            create_fingerprints_df(spark, fingerprints), 4, GOLAY, tile_size=20
        )
    )

    assert (
        find_reference_components(fingerprints, untiled_edges)
        == find_reference_components(fingerprints, tiled_edges)
        == cluster_by_brute_force(fingerprints)
    )
    assert len(untiled_edges) < 12 * len(fingerprints) < len(tiled_edges)


@pytest.mark.parametrize(
    ("max_distance", "max_homes"), [(1, 0), (3, 0), (4, 0), (4, 60)]
)
def test_meet_in_the_middle_preserves_components_of_dense_clusters(
    spark, max_distance, max_homes
):
    rng, values = random.Random(max_distance), set()
    for centre, size in ((2**64 - 1, 200), (rng.getrandbits(64), 40)):
        for _ in range(size):
            member = flip_random_bits(rng, centre, rng.randrange(2, 9))
            values |= {
                member,
                flip_random_bits(rng, member, max_distance + rng.randrange(2)),
            }
    fingerprints = dict(enumerate(values))

    edges_df = find_spanning_edges(
        create_fingerprints_df(spark, fingerprints), max_distance, GOLAY, 10, max_homes
    )

    edges = collect_sorted_rows(edges_df)
    assert find_reference_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, max_distance
    )
    assert all(high > low for high, low in edges) and "hub" in get_final_plan(edges_df)


def test_selects_code_with_more_anchors_for_larger_inputs():
    assert (select_cheapest_code(10**6, 4), select_cheapest_code(10**10, 4)) == (
        GOLAY,
        HAMMING,
    )
    with pytest.raises(ValueError, match="30 bits"):
        select_cheapest_code(10, 30)


def test_edge_case_fingerprints_match_reference_simhash(spark):
    fingerprints = {
        row[0]: compute_reference_simhash(row[1]) for row in EDGE_CASE_ROWS_WITH_ID
    }

    actual = collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, EDGE_CASE_ROWS))
    )

    assert {doc_id: bits % 2**64 for doc_id, bits, _ in actual} == fingerprints
    assert {
        doc_id: component for doc_id, _, component in actual
    } == cluster_by_brute_force(fingerprints)
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] == 0


def test_sample_components_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    component_ids = cluster_by_brute_force(fingerprints)

    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_drop_near_duplicates_keeps_lowest_doc_id(spark):
    texts = [
        generate_text(1, 3000),
        generate_text(2),
        generate_text(1, 3000).upper() + " more",
        generate_text(3),
    ]

    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_from_texts(spark, texts)), "doc_id"
    ) == [(0,), (1,), (3,)]
