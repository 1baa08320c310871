"""Tests that search task memory does not grow with corpus size and that results stay exact."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterator
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from storymart.operators import arrays, tiles
from tests.building import make_df, collect_sorted_rows


def measure_peak_memory_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_word_tile_batches(
    n_blocks: int, n_groups: int = 20_000
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"block": pa.nulls(2, pa.int64()), "ticket_id": [1, 1], "term": ["a", "b"]}
    )
    for block in range(n_blocks):
        ids = np.arange(n_groups) * n_blocks + block
        postings = {
            "group_ids": [ids, ids[:1]],
            "weights": [np.ones(n_groups), [block + 1.0]],
        }
        yield pa.record_batch({"block": [block, block], "term": ["a", "b"], **postings})


def capture_tiled_rows(
    monkeypatch, module, run_search: Callable[[], object]
) -> DataFrame:
    """Run a search and return the DataFrame, including `_tile`, that `module` passes to `map_tiles`."""
    spy = Mock(wraps=tiles.map_tiles)
    monkeypatch.setattr(module, "map_tiles", spy)
    run_search()
    return spy.call_args.args[0]


@pytest.mark.parametrize("n_values", [3, 10_000])
def test_incremental_top_k_matches_global_top_k(monkeypatch, n_values):
    monkeypatch.setattr(arrays, "LEADERS_AT_ONCE", 20)
    rng = np.random.default_rng(n_values)
    query_indices, row_indices = np.divmod(rng.permutation(11 * 300), 300)
    scores = rng.integers(n_values, size=len(row_indices)) + 1e-11 * rng.random(
        len(row_indices)
    )
    accumulator = arrays.TopKAccumulator(12, 5)
    for batch in np.array_split(np.arange(len(row_indices)), 30):
        accumulator.offer(query_indices[batch], row_indices[batch], scores[batch])
    actual = map(np.concatenate, zip(*accumulator.ranked()))
    assert [*map(list, actual)] == [
        *map(list, arrays.select_top_k([(query_indices, row_indices, scores)], 5))
    ]


def test_tile_compares_corpus_in_batches(any_spark):
    def compare(queries, corpus, k, thresholds):
        if len(corpus) > 16:
            raise MemoryError(len(corpus))
        return compare_all(queries, corpus, k, thresholds)

    compare_all = arrays.compare_all
    queries = make_df(
        any_spark,
        "query_id bigint, vector array<double>",
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
    )
    corpus = any_spark.range(100).selectExpr(
        "id AS match_id", "array(1D, id) AS vector", "string(id) AS label"
    )
    matches = tiles.find_top_k_matches(queries, corpus, compare, 2, rows_at_once=16)
    assert collect_sorted_rows(matches, "query_id", "rank_no", "label") == [
        (1, 1, "0"),
        (1, 2, "1"),
        (2, 1, "99"),
        (2, 2, "98"),
    ]


def test_vectors_below_score_threshold_are_not_rescored():
    vectors = pa.table(
        {
            "vector": arrays.to_vector_column(
                np.random.default_rng(0).standard_normal((500, 32))
            )
        }
    )
    query_indices, row_indices, _, _ = arrays.select_top_k(
        arrays.compare_all(vectors, vectors, 10, np.full(500, 0.99)), 10
    )
    assert list(query_indices) == list(row_indices) == list(range(500))


def test_cell_probing_memory_is_bounded_as_query_count_grows():
    rng = np.random.default_rng(0)
    corpus = pa.table(
        {
            "vector": arrays.to_vector_column(rng.standard_normal((200, 4))),
            "cell": np.arange(200),
        }
    )
    probed_cells = arrays.to_vector_column(np.tile(np.arange(200), (10_000, 1)))
    queries = pa.table(
        {
            "vector": arrays.to_vector_column(rng.standard_normal((10_000, 4))),
            "_cells": probed_cells,
        }
    )

    def search(n_queries: int, compare=arrays.compare_in_cells) -> list[int]:
        return arrays.select_top_k(compare(queries[:n_queries], corpus, 1), 1)[
            1
        ].tolist()

    assert search(1000) == search(1000, arrays.compare_all)
    assert measure_peak_memory_bytes(
        lambda: search(10_000)
    ) < 1.5 * measure_peak_memory_bytes(lambda: search(1000))


def test_long_tickets_are_scored_against_postings_in_batches():
    terms = np.arange(2000).repeat(20)
    row_indices = np.arange(40_000) % 1000
    postings, (query_indices, query_terms) = (
        terms,
        row_indices,
        1 + row_indices / 10,
    ), np.divmod(np.arange(200 * 2000), 2000)

    def search(n_tickets: int) -> list[int]:
        queries = query_indices[: n_tickets * 2000], query_terms[: n_tickets * 2000]
        return arrays.select_top_k(
            arrays.score_postings(queries, postings, 1, np.full(n_tickets, -np.inf)), 1
        )[1].tolist()

    assert search(3) == [999] * 3
    assert measure_peak_memory_bytes(
        lambda: search(200)
    ) < 1.5 * measure_peak_memory_bytes(lambda: search(50))


def test_weights_are_summed_in_query_term_order_for_common_and_rare_terms(monkeypatch):
    monkeypatch.setattr(arrays, "SCORES_AT_ONCE", 5000)
    rng = np.random.default_rng(0)
    weights = rng.random((60, 400)) * (
        rng.random((60, 400)) < rng.choice([0, 0.02, 0.5], (60, 1))
    )
    query_term_masks = rng.random((30, 60)) < np.linspace(0, 0.5, 30)[:, None]
    scores = np.array([sum(weights[mask], np.zeros(400)) for mask in query_term_masks])
    candidates = arrays.score_postings(
        query_term_masks.nonzero(),
        (*weights.nonzero(), weights[weights > 0]),
        7,
        np.full(30, -np.inf),
    )
    expected = arrays.select_top_k([(*scores.nonzero(), scores[scores > 0])], 7)
    assert [*map(list, arrays.select_top_k(candidates, 7))] == [*map(list, expected)]


def test_vector_comparison_memory_is_bounded_as_query_count_grows():
    vectors = pa.table(
        {
            "vector": arrays.to_vector_column(
                np.random.default_rng(0).standard_normal((30_000, 64))
            )
        }
    )

    def search(n_queries: int) -> list[int]:
        return arrays.select_top_k(
            arrays.compare_all(vectors[:n_queries], vectors[:2000], 1), 1
        )[1].tolist()

    assert search(2000) == list(range(2000))
    assert measure_peak_memory_bytes(
        lambda: search(30_000)
    ) < 1.5 * measure_peak_memory_bytes(lambda: search(3000))


def test_large_corpus_rows_are_compared_in_smaller_batches(spark):
    def compare(queries, corpus, k, thresholds):
        if corpus.nbytes > 8 << 20:
            raise MemoryError(corpus.nbytes)
        return count_shared(queries, corpus, k, thresholds)

    count_shared = arrays.count_shared
    queries = make_df(
        spark,
        "query_id bigint, _cell int, vector array<bigint>",
        (1, 0, [0, 1]),
        (2, 0, [3997, 3998]),
    )
    corpus = spark.range(3000).selectExpr(
        "id AS match_id", "0 AS cell", "sequence(id, id + 999) AS vector"
    )
    actual = collect_sorted_rows(
        tiles.find_top_k_matches(queries, corpus, compare, 2),
        "query_id",
        "rank_no",
        "match_id",
        "score",
    )
    assert actual == [(1, 1, 0, 2), (1, 2, 1, 1), (2, 1, 2999, 2), (2, 2, 2998, 1)]


def test_large_k_reduces_queries_per_tile(spark, monkeypatch):
    queries = spark.range(1000).selectExpr("id AS query_id", "array(1D, id) AS vector")
    corpus = queries.withColumnRenamed("query_id", "match_id")
    monkeypatch.setattr(tiles, "BLOCK_MATCHES", 100_000, raising=False)
    tiled_df = capture_tiled_rows(
        monkeypatch,
        tiles,
        lambda: tiles.find_top_k_matches(queries, corpus, arrays.compare_all, 500),
    )
    query_counts = [
        n for _, n in tiled_df.filter("_is_query").groupBy("_tile").count().collect()
    ]
    assert sum(query_counts) == 1000 and max(query_counts) < 250


def test_cores_are_split_across_scopes_to_limit_corpus_replication(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    queries = spark.range(40_000).selectExpr(
        "id AS query_id", "id % 2 AS scope", "array(1D, id) AS vector"
    )
    corpus = queries.withColumnRenamed("query_id", "match_id")
    tiled_df = capture_tiled_rows(
        monkeypatch,
        tiles,
        lambda: tiles.find_top_k_matches(
            queries, corpus, arrays.compare_all, 5, ["scope"]
        ),
    )
    replication_factor = (n_cores + 1) // 2
    actual = collect_sorted_rows(
        tiled_df.filter("NOT _is_query").groupBy("_tile").count()
    )
    assert actual == [(tile, 20_000) for tile in range(2 * replication_factor)]
