"""Tests for tree and graph operators against pure-Python reference traversals."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storymart.operators.components import connected_components
from storymart.operators.forest import (
    resolve_hierarchy,
    aggregate_subtrees,
    detect_cycles,
)
from tests.building import make_df, collect_sorted_rows

EDGE_SCHEMA = "id bigint, parent_id bigint"


def get_ancestor_path(parents: dict, node: int) -> tuple[list[int], bool]:
    """Return the path from `node` through its ancestors, and whether it ends at a root."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] not in parents


def make_edge_case_graph(spacing: int) -> dict:
    """Build a parent map with shuffled IDs: a long chain, a star, cycles of several sizes with tails, and an orphan."""
    rng = random.Random(spacing)
    ids = iter(rng.sample(range(-200 * spacing, 200 * spacing, spacing), 400))
    parents = {}

    def add_chain(length: int, parent_id: int | None) -> list[int]:
        nodes = [next(ids) for _ in range(length)]
        parents.update(zip(nodes, [parent_id, *nodes]))
        return nodes

    hub = add_chain(130, None)[64]
    for _ in range(130):
        add_chain(1, hub)
    for size in (1, 2, 3, 16):
        cycle = add_chain(size, None)
        parents[cycle[0]] = cycle[-1]
        add_chain(19, cycle[0])
    add_chain(3, 2**63 - 1)
    return parents


def assert_resolves_hierarchy(spark, parents: dict) -> None:
    expected = []
    for node in sorted(parents):
        path, has_root = get_ancestor_path(parents, node)
        hierarchy_fields = (
            (path[-1], len(path) - 1, next((n for n in path if n % 5 == 0), None))
            if has_root
            else (None,) * 3
        )
        expected.append((node, node in parents.values(), *hierarchy_fields))
    hierarchy_df = resolve_hierarchy(
        make_df(spark, EDGE_SCHEMA, *parents.items()), marked="id % 5 = 0"
    )
    assert (
        collect_sorted_rows(
            hierarchy_df, "id", "has_child", "root_id", "depth", "marked_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    "spacing", [1, 1001, 10**15 + 1], ids=["two blocks", "few blocks", "a block each"]
)
def test_resolve_hierarchy_matches_reference(any_spark, spacing):
    assert_resolves_hierarchy(any_spark, make_edge_case_graph(spacing))


SPACED_IDS = st.integers(0, 11).map(lambda n: n * 20_001)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.dictionaries(SPACED_IDS, st.none() | SPACED_IDS, min_size=4))
def test_resolve_hierarchy_matches_reference_on_arbitrary_graphs(spark, parents):
    assert_resolves_hierarchy(spark, parents)


def test_cycles_are_identified_by_min_node_id(any_spark):
    parents = make_edge_case_graph(1)
    rootless = {
        node: parent
        for node, parent in parents.items()
        if not get_ancestor_path(parents, node)[1]
    }
    expected = []
    for node in sorted(rootless):
        path, _ = get_ancestor_path(parents, node)
        cycle = path[path.index(parents[path[-1]]) :]
        expected.append((node, parents[node], node in cycle, min(cycle)))
    assert (
        collect_sorted_rows(
            detect_cycles(make_df(any_spark, EDGE_SCHEMA, *rootless.items()))
        )
        == expected
    )


def test_subtree_totals_cover_all_descendants(any_spark):
    parents = make_edge_case_graph(1)
    paths = {
        node: path
        for node in parents
        for path, has_root in [get_ancestor_path(parents, node)]
        if has_root
    }
    nodes = [
        (node, parents[node], len(path) - 1, node * 3) for node, path in paths.items()
    ]
    expected = []
    for node in sorted(paths):
        subtree_paths = [path for path in paths.values() if node in path]
        expected.append(
            (
                node,
                max(path.index(node) for path in subtree_paths),
                sum(3 * path[0] for path in subtree_paths),
            )
        )
    assert (
        collect_sorted_rows(
            aggregate_subtrees(
                make_df(any_spark, f"{EDGE_SCHEMA}, depth int, x bigint", *nodes), ["x"]
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(3).sample(range(600), 600)
    long_chain = ids[:400]
    star = ids[400:599]
    isolated_node = ids[599]
    edges = [
        *zip(long_chain, long_chain[1:]),
        *((leaf, star[0]) for leaf in star * 2),
        (isolated_node, isolated_node),
    ]
    expected = sorted(
        (node, min(component))
        for component in (long_chain, star)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a bigint, b bigint", *edges))
        )
        == expected
    )
