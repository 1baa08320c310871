"""Exact cosine similarity search and pairwise statistics, without materializing a row per pair."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storymart.functions.sql import exprs
from storymart.operators.arrays import (
    compare_all,
    to_normalized_matrix,
    to_vector_column,
)
from storymart.operators.joins import join_null_safe, prepare_lookup_table
from storymart.operators.tiles import find_top_k_matches, block_count_sql

SUMMARY_BLOCK_ROWS = 1 << 15


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    by: Sequence[str] = (),
    exclude_self: bool = False,
) -> DataFrame:
    """Run `find_top_k_matches` with exact `cosine` similarity. A zero vector has similarity 0 to every vector."""
    matches = find_top_k_matches(queries, corpus, compare_all, k, by, exclude_self)
    return matches.withColumnRenamed("score", "cosine")


def pairwise_cosine(vectors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count `n` and the `mean` and standard `deviation` of its pairwise cosine similarities.

    `vectors` must have `id` and `vector`. Both statistics are derived from the unit vectors' mean and scatter
    matrix, so the cost is linear in the row count. Blocks are centred before merging (Chan, Golub and LeVeque,
    1979) for numerical stability when the deviation is near 0.
    """
    sizes = vectors.groupBy(*by).agg(
        *exprs("count(*) AS n", "max(size(vector)) AS dim")
    )
    block_counts, _ = prepare_lookup_table(
        sizes.selectExpr(
            *by, f"{block_count_sql('n', 'dim', SUMMARY_BLOCK_ROWS)} AS _blocks"
        )
    )
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in vectors.select(*by).dtypes
    )

    def summarize_block(block: pa.Table) -> pa.Table:
        unit_vectors = to_normalized_matrix(block["vector"])
        centroid = unit_vectors.mean(axis=0, keepdims=True)
        centred = unit_vectors - centroid
        return pa.table(
            {
                **{name: block[name][:1] for name in by},
                "n": [len(unit_vectors)],
                "n_nonzero": [int(unit_vectors.any(axis=1).sum())],
                "centre": to_vector_column(centroid),
                "scatter": to_vector_column((centred.T @ centred).reshape(1, -1)),
            }
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = n_nonzero = centroid = scatter = 0
        for batch in batches:
            n_nonzero += pc.sum(batch["n_nonzero"]).as_py()
            for m, block_centroid, block_scatter in zip(
                batch["n"].to_pylist(), batch["centre"], batch["scatter"]
            ):
                delta = block_centroid.values.to_numpy() - centroid
                weight = m / (n + m)
                scatter += (
                    block_scatter.values.to_numpy().reshape(len(delta), len(delta))
                    + np.outer(delta, delta) * n * weight
                )
                centroid += delta * weight
                n += m
        mean = variance = 0.0
        if n > 1:
            # Sum the squared deviations of all n * n dot products from `gram_mean`, then subtract the self-pairs.
            ordered_pairs = float(n * (n - 1))
            scatter_trace = np.trace(scatter)
            gram_mean = (n_nonzero - scatter_trace) / n
            mean_shift = -scatter_trace / ordered_pairs
            total_sum_sq = (
                2 * n * (centroid @ scatter @ centroid) + np.square(scatter).sum()
            )
            diagonal_sum_sq = (
                n_nonzero * (1 - gram_mean) ** 2 + (n - n_nonzero) * gram_mean**2
            )
            mean = gram_mean + mean_shift
            variance = (
                (total_sum_sq - diagonal_sum_sq) / ordered_pairs - mean_shift**2
                if n > 2
                else 0.0
            )
        stats = {"n": [n], "mean": [mean], "deviation": [math.sqrt(max(variance, 0.0))]}
        yield pa.record_batch({**{name: batch[name][:1] for name in by}, **stats})

    return (
        join_null_safe(vectors, block_counts, by)
        .selectExpr(*by, "pmod(xxhash64(id), _blocks) AS _block", "vector")
        .groupBy(*by, "_block")
        .applyInArrow(
            summarize_block,
            f"{key_schema}, n bigint, n_nonzero bigint, centre array<double>, scatter array<double>",
        )
        .groupBy(*by)
        .applyInArrow(
            merge_summaries, f"{key_schema}, n bigint, mean double, deviation double"
        )
    )
