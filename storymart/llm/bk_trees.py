"""Exact Hamming-radius matching of 64-bit fingerprints using BK-trees, without an all-pairs comparison.

A single global tree would prune poorly, because random fingerprints are roughly equidistant. Fingerprints are
therefore bucketed first: when split into `radius + k` blocks, two within `radius` match on at least `k` blocks.
Each bucket is split into shards of bounded size, and each shard gets a tree in which a node's children are keyed
by their distance to it. A probe at distance d from a node follows only the edges within `radius` of d.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    xxhash64,
)

from storymart.operators.components import connected_components
from storymart.operators.joins import join_lookup
from storymart.runtime import fits_broadcast, materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FINGERPRINT_BITS = 64
EDGES_PER_NODE = FINGERPRINT_BITS + 1

# More matching blocks give smaller buckets but replicate each fingerprint more often. Results are unaffected.
TARGET_BUCKET_SIZE = 64
MAX_MATCHING_BLOCKS = 4

# Number of neighboring shards in its bucket that a shard searches first, and the growth factor for each later pass.
REACH = 16

PAIR_BATCH_SIZE = 1 << 16
MAX_BUFFERED_EDGES = 1 << 20

EdgeList = tuple[np.ndarray, np.ndarray]


def find_hamming_components(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, shard_size: int = 512
) -> DataFrame:
    """Return the `connected_components` of distinct `fingerprint` values, connecting all pairs within `radius`.

    Trees are built on the executors. They are broadcast if their measured size fits the session's broadcast
    threshold, and shuffle-joined to their probes otherwise.

    A large near-duplicate cluster produces a bucket with many shards, but searching a few connects most of it.
    Only fingerprints still outside the bucket's largest component continue searching, eventually across all of
    its shards. No connection is missed, since any two fingerprints that stopped early are already connected.
    """
    shards = _build_shards(
        fingerprints, build_bucket_masks(radius, n_fingerprints), shard_size
    )
    indexed_shards = shards.withColumn(
        "slots", arrow_udf(_build_trees, "array<int>")("nodes")
    )
    shards, metrics = materialize_with_metrics(
        indexed_shards,
        True,
        n_bytes="sum(96 + 12 * size(nodes))",
        widest="max(n_shards)",
    )
    trees = shards.select("bucket", "shard", "nodes", "slots")
    if fits_broadcast(trees.sparkSession, metrics["n_bytes"] or 0):
        trees = broadcast(trees)

    search_range = REACH
    components = connected_components(
        _find_edges(shards, trees, radius, behind=search_range, ahead=0)
    )
    while search_range + 1 < (metrics["widest"] or 0):
        remaining_probes = _exclude_largest_component(
            shards.filter(f"n_shards > {search_range + 1}"), components
        )
        search_range *= REACH
        components = connected_components(
            _find_edges(
                remaining_probes, trees, radius, behind=search_range, ahead=search_range
            ).union(components)
        )
    return components


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one."""
    n_matching = 1
    while (
        n_matching < MAX_MATCHING_BLOCKS
        and n_fingerprints >> (FINGERPRINT_BITS * n_matching // (radius + n_matching))
        > TARGET_BUCKET_SIZE
    ):
        n_matching += 1
    n_blocks = radius + n_matching
    block_masks = [
        sum(1 << bit for bit in range(start_bit, FINGERPRINT_BITS, n_blocks))
        for start_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shards(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Collect fingerprints into `nodes` by `bucket` and `shard`, dropping single-fingerprint buckets."""
    bucket_keys = [
        xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(bucket_keys)).alias("bucket")
    )
    shard_counts = members.groupBy("bucket").agg(
        expr(f"ceil(count(*) / {shard_size}) AS n_shards")
    )
    return (
        join_lookup(
            members,
            shard_counts.filter("n_shards > 1"),
            ["bucket"],
            "fingerprint",
            "left",
        )
        .groupBy(
            "bucket",
            "n_shards",
            expr("pmod(xxhash64(fingerprint), nvl(n_shards, 1)) AS shard"),
        )
        .agg(expr("sort_array(collect_list(fingerprint)) AS nodes"))
        .filter("size(nodes) > 1 OR n_shards > 1")
    )


def _find_edges(
    probes: DataFrame, trees: DataFrame, radius: int, behind: int, ahead: int
) -> DataFrame:
    """Return edges (`a`, `b`) by querying each probe shard's `nodes` against its own and neighboring trees.

    Each task emits a spanning forest of its matches, so a dense cluster does not produce one row per pair.
    """
    target_shards_sql = f"explode(sequence(greatest(shard - {behind}, 0), least(shard + {ahead}, n_shards - 1))) AS shard"
    # Rows are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = probes.selectExpr(
        "bucket", target_shards_sql, "nodes AS probes"
    ).repartition(n_partitions, "bucket", "shard")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            edges for batch in batches for edges in _search_trees(batch, radius)
        )
        for edges in _reduce_to_spanning_forests(edge_batches):
            yield pa.record_batch(list(edges), names=["a", "b"])

    return (
        queries.join(trees, ["bucket", "shard"])
        .drop("bucket", "shard")
        .mapInArrow(search_partition, "a long, b long")
    )


def _exclude_largest_component(shards: DataFrame, components: DataFrame) -> DataFrame:
    """Filter each shard's `nodes` to those outside the largest component of their bucket."""
    members = shards.selectExpr(
        "bucket", "n_shards", "shard", "explode(nodes) AS id"
    ).join(components, "id", "left")
    members = materialize(
        members.withColumn("component_id", coalesce("component_id", "id")),
        as_table=True,
    )
    component_sizes = members.groupBy("bucket", "component_id").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        expr("max(struct(count, component_id)).component_id AS largest")
    )
    return (
        join_lookup(members, largest_components, ["bucket"], "id")
        .filter("component_id != largest")
        .groupBy("bucket", "n_shards", "shard")
        .agg(collect_list("id").alias("nodes"))
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, and the start offset and length of each list."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _build_trees(shards: pa.Array) -> pa.Array:
    """Build a BK-tree per shard, encoded as one slot per node: `EDGES_PER_NODE` * parent index + distance to parent.

    The first node is the root and has slot 0. All trees in a batch are built together, one level at a time.
    """
    nodes, roots, sizes = _flatten_lists(shards)
    node_roots = np.repeat(roots, sizes)
    slots = node_roots * EDGES_PER_NODE
    pending = np.flatnonzero(node_roots != np.arange(len(nodes)))
    parents = node_roots[pending]
    while len(pending):
        slots[pending] = parents * EDGES_PER_NODE + _hamming_distance(
            nodes[pending], nodes[parents]
        )
        _, first_idx, inverse_idx = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        slot_owners = pending[first_idx][inverse_idx]
        pending, parents = (
            pending[slot_owners != pending],
            slot_owners[slot_owners != pending],
        )
    offsets = np.append(roots, len(nodes)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, (slots - node_roots * EDGES_PER_NODE).astype(np.int32)
    )


def _search_trees(batch: pa.RecordBatch, radius: int) -> Iterator[EdgeList]:
    """Query each row's tree with that row's probes, yielding the non-identical (probe, node) pairs within `radius`."""
    nodes, roots, sizes = _flatten_lists(batch["nodes"])
    probes, _, n_probes = _flatten_lists(batch["probes"])
    slots = _flatten_lists(batch["slots"])[0] + np.repeat(roots, sizes) * EDGES_PER_NODE
    children = np.argsort(slots)
    slots = slots[children]

    stack = [(probes, np.repeat(roots, n_probes))]
    while stack:
        probe, node_idx = stack.pop()
        if len(probe) > PAIR_BATCH_SIZE:
            stack.append((probe[PAIR_BATCH_SIZE:], node_idx[PAIR_BATCH_SIZE:]))
            probe = probe[:PAIR_BATCH_SIZE]
            node_idx = node_idx[:PAIR_BATCH_SIZE]
        distance = _hamming_distance(probe, nodes[node_idx])
        is_match = (distance > 0) & (distance <= radius)
        yield probe[is_match], nodes[node_idx[is_match]]

        starts = np.searchsorted(
            slots, node_idx * EDGES_PER_NODE + np.maximum(distance - radius, 1)
        )
        counts = (
            np.searchsorted(
                slots,
                node_idx * EDGES_PER_NODE
                + np.minimum(distance + radius, FINGERPRINT_BITS),
                "right",
            )
            - starts
        )
        if counts.any():
            child_positions = np.repeat(
                starts - (np.cumsum(counts) - counts), counts
            ) + np.arange(counts.sum())
            stack.append((np.repeat(probe, counts), children[child_positions]))


def _reduce_to_spanning_forests(found: Iterable[EdgeList]) -> Iterator[EdgeList]:
    """Reduce edges to spanning forests with the same components, buffering about `MAX_BUFFERED_EDGES` at a time."""
    buffer, n_buffered = [], 0
    for edges in found:
        buffer.append(edges)
        n_buffered += len(edges[0])
        if n_buffered >= MAX_BUFFERED_EDGES:
            yield _to_star_edges(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(buffer)


def _to_star_edges(links: list[EdgeList]) -> EdgeList:
    """Return an edge to each component's minimum vertex from every other vertex in that component."""
    vertices, endpoints = np.unique(np.hstack(links), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = labels != np.arange(len(vertices))
    return vertices[is_non_root], vertices[labels[is_non_root]]
