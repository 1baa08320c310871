"""Tests for exact and approximate vector search against a brute-force NumPy reference."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from storymart.functions.vectors import cosine
from storymart.operators import arrays, similarity
from storymart.operators.arrays import l2_normalize
from tests.building import make_df


def make_edge_case_vectors(n_vectors: int, dim: int = 6) -> np.ndarray:
    """Generate random vectors that include duplicates, near-duplicates and zero vectors.

    A third are identical up to scale. Distinguishing the near-duplicates requires more than single precision.
    """
    rng = np.random.default_rng(n_vectors)
    vectors = rng.standard_normal((n_vectors, dim))
    vectors[::3] = vectors[0] * rng.choice([1, 1, 3], (len(vectors[::3]), 1))
    vectors[1::30] = vectors[1] + 1e-4 * rng.standard_normal(vectors[1::30].shape)
    vectors[5::50] = 0
    return vectors


def make_query_and_match_dfs(spark, vectors: np.ndarray, scopes=None):
    rows = [
        (scope, n, list(vector))
        for n, (scope, vector) in enumerate(zip(scopes or [0] * len(vectors), vectors))
    ]
    df = make_df(spark, "scope int, id bigint, vector array<double>", *rows)
    df = df if scopes else df.drop("scope")
    return df.withColumnRenamed("id", "query_id"), df.withColumnRenamed(
        "id", "match_id"
    )


def test_mismatched_vector_dimensions_are_rejected(spark):
    queries = make_query_and_match_dfs(spark, np.ones((2, 3)))[0]
    corpus = make_query_and_match_dfs(spark, np.ones((2, 4)))[1]
    with pytest.raises(PySparkException, match="size"):
        similarity.nearest(queries, corpus, 1).collect()
    with pytest.raises(PySparkException, match="differ in size"):
        make_df(spark, "a array<float>, b array<float>", ([1.0], [1.0, 2.0])).select(
            cosine("a", "b")
        ).collect()


SETS_IN_CELLS = st.lists(
    st.tuples(st.integers(0, 3), st.lists(st.sampled_from("abcde"), unique=True)),
    min_size=1,
)


@settings(deadline=None)
@given(
    SETS_IN_CELLS,
    SETS_IN_CELLS.map(sorted),
    st.integers(1, 4),
    st.sampled_from([1, 7, 1000]),
)
def test_count_shared_matches_set_intersection_size(queries, corpus, k, batch_size):
    def make_table(rows: list[tuple], cell_column: str) -> pa.Table:
        return pa.table(
            list(zip(*rows)),
            pa.schema({cell_column: pa.int64(), "vector": pa.list_(pa.string())}),
        )

    expected = []
    for query_index, (query_cell, query_values) in enumerate(queries):
        overlap_counts = {
            row: len(set(query_values) & set(values))
            for row, (cell, values) in enumerate(corpus)
            if cell == query_cell
        }
        top_k_rows = sorted(overlap_counts, key=lambda row: -overlap_counts[row])[:k]
        expected += [
            (query_index, row, overlap_counts[row], rank)
            for rank, row in enumerate(top_k_rows, 1)
        ]
    with patch.object(arrays, "COUNTS_AT_ONCE", batch_size):
        actual = arrays.select_top_k(
            arrays.count_shared(
                make_table(queries, "_cell"), make_table(corpus, "cell"), k
            ),
            k,
        )
    assert list(zip(*actual)) == expected
