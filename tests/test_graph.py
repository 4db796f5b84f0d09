"""Test pointer-jumping graph operators against a naive step-by-step traversal."""

import random
from collections import defaultdict

import pytest

from minutemill.operators.graph import (
    connected_components,
    dependent_totals,
    resolve_roots,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def build_complex_graph() -> dict[str, str]:
    """Build a long chain, a long cycle with subtrees, short cycles, a hub and random edges."""
    rng = random.Random(11)
    parents = {f"chain{i}": f"chain{i + 1}" for i in range(70)}
    cycle = [f"ring{i}" for i in rng.sample(range(100), 37)]
    parents |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    for i in range(60):
        parents[f"twig{i}"] = rng.choice([rng.choice(cycle), f"twig{max(i - 1, 0)}"])
    parents |= {"self": "self", "a": "b", "b": "a", "": "a"}
    parents |= {f"leaf{i}": "hub" for i in range(80)}
    return parents | {f"any{i}": f"any{rng.randrange(70)}" for i in range(60)}


def walk_ancestors(parents: dict[str, str], node: str) -> list[str]:
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


GRAPHS = {
    "tangle": build_complex_graph(),
    "one link": {"a": "b"},
    "one loop": {"a": "a"},
    "nothing": {},
}


@pytest.mark.parametrize("name", GRAPHS)
def test_resolves_roots_and_detects_cycles(spark, name):
    parents, expected = GRAPHS[name], []
    for node, parent in parents.items():
        path = walk_ancestors(parents, node)
        resolution = (
            (None, None, True)
            if path[-1] in parents
            else (path[-1], len(path) - 1, False)
        )
        expected.append((node, parent, *resolution))

    result_df = resolve_roots(
        create_df(spark, "node string, parent string", parents.items())
    )

    assert_same_rows(
        collect_sorted_rows(result_df, "node", "parent", "root", "hops", "loops"),
        expected,
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_dependent_totals_match_naive_traversal(spark, name):
    parents = GRAPHS[name]
    weights = {node: 3 * i - 20 for i, node in enumerate(parents) if i % 4 != 3}
    dependents_by_node = defaultdict(list)
    for node in parents:
        for hops, ancestor in enumerate(walk_ancestors(parents, node)[1:], start=1):
            dependents_by_node[ancestor].append((weights.get(node, 0), hops))

    result_df = dependent_totals(
        create_df(spark, "node string, parent string", parents.items()),
        create_df(spark, "node string, weight bigint", weights.items()),
    )

    expected = [
        (
            node,
            len(dependents),
            sum(weight for weight, _ in dependents),
            max(hops for _, hops in dependents),
        )
        for node, dependents in dependents_by_node.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_connected_components_are_labeled_by_min_node(spark):
    rng = random.Random(13)
    path = rng.sample(range(1000, 2000), 200)
    edges = [*zip(path, path[1:]), *(rng.sample(range(300), 2) for _ in range(170))]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )

    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_same_rows(collect_sorted_rows(connected_components(edges_df)), expected)
