"""Tests that SimHash groups match an all-pairs comparison, including when buckets are sharded into many BK-trees."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from storymart.llm import bk_trees
from storymart.llm.bk_trees import (
    EDGES_PER_NODE,
    _build_trees,
    build_bucket_masks,
    find_hamming_components,
)
from storymart.llm.simhash import SimHashDedup
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT.upper() + " and a new end"),
    *((30 + i, generate_text(i % 3, 1500) + f" edit {i}" * (i % 7)) for i in range(45)),
    *((100 + i, generate_text(100 + i, 30)) for i in range(20)),
]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + 4]), 42):064b}"
        for i in shingle_starts
    ]
    return to_signed_int64(
        sum(
            1 << 63 - i
            for i, bits in enumerate(zip(*hashes))
            if 2 * bits.count("1") > len(hashes)
        )
    )


def reference_connected_components(
    nodes: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def brute_force_clusters(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    clusters = brute_force_clusters({value for _, value in rows}, 4)
    assert max(map(len, clusters.values())) > 2

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, value in rows
                if value in clusters[fingerprint] and i is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, value, get_min_doc_id(value), min(clusters[value]))
        for doc_id, value in rows
    )


def test_groups_match_brute_force(spark, expected):
    assert collect_sorted_rows(SimHashDedup().groups(documents(spark, ROWS))) == [
        row[:3] for row in expected
    ]


def test_drop_duplicates_keeps_first_row_per_group(harsh_spark, expected):
    deduplicated = SimHashDedup(shard_size=3).drop_duplicates(
        documents(harsh_spark, ROWS)
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "fingerprint") == sort_rows(
        (i, "mine") for i, _ in {row[2:] for row in expected}
    )


@pytest.mark.parametrize(
    ("radius", "shard_size", "assumed_size"), [(4, 16, 500), (3, 512, 1 << 30)]
)
def test_edges_connect_dense_clusters_and_long_chains(
    any_spark, monkeypatch, radius, shard_size, assumed_size
):
    monkeypatch.setattr(bk_trees, "REACH", 3)
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    fingerprints = [flip_random_bits(-1, rng.randint(0, 5)) for _ in range(300)]
    for _ in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([radius] * 9 + [radius + 1]))
        )
    distinct_fingerprints = make_df(
        any_spark, "fingerprint bigint", *zip(set(fingerprints))
    )
    edges = find_hamming_components(
        distinct_fingerprints, assumed_size, radius, shard_size
    ).collect()
    assert reference_connected_components(fingerprints, edges) == brute_force_clusters(
        set(fingerprints), radius
    )


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(0, 1 << 40))
def test_fingerprints_within_radius_share_a_bucket(differing_bits, n_fingerprints):
    difference = sum(1 << bit for bit in differing_bits)
    assert any(not difference & mask for mask in build_bucket_masks(4, n_fingerprints))


def test_bk_tree_edge_labels_match_distance_to_descendants():
    nodes = random.Random(1).sample(range(4096), 200)
    slots = _build_trees(pa.array([[1, 2, 3], nodes]))[1].as_py()
    assert len(set(slots)) == len(slots)
    for index, node in enumerate(nodes):
        while index:
            index, edge_distance = divmod(slots[index], EDGES_PER_NODE)
            assert hamming_distance(node, nodes[index]) == edge_distance


def test_empty_input_returns_no_groups(spark):
    assert SimHashDedup().groups(documents(spark, [])).collect() == []
