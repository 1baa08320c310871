"""A text encoder trained only on task descriptions, as an offline baseline for served models.

It uses latent semantic analysis (Deerwester et al., 1990): texts are TF-IDF vectors, and the model holds their top
singular vectors, computed by randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Training makes a
few passes over all texts. The vocabulary is not pruned: terms are hashed into a fixed number of buckets, which
bounds the model size regardless of vocabulary size. Only the model is collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pmod, size, transform, xxhash64

from storymart.functions.text import plain_text, tokenize
from storymart.operators.arrays import l2_normalize, to_vector_column
from storymart.runtime import repartition_small_input
from storymart.sources.store import Store

# Pickle the model by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM_VECTORS = "term_vectors"
NUM_TERM_BUCKETS = 1 << 16

# Extra components computed during training so that the retained ones converge faster.
OVERSAMPLING_DIMS = 8
SEED = 7

# Matrices are accumulated in double precision but transferred in single precision.
TRANSFER_DTYPE = np.float32


@dataclass(frozen=True)
class LatentModel:
    """LSA model: hashed vocabulary `terms`, their `idf`, and `directions`, a row of term weights per dimension."""

    terms: pa.Array
    idf: np.ndarray
    directions: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert term lists to a sparse TF-IDF matrix with L2-normalized rows, as COO (rows, columns, values)."""
        columns = (
            pc.index_in(pc.list_flatten(texts), self.terms).fill_null(-1).to_numpy()
        )
        rows = np.arange(len(texts)).repeat(pc.list_value_length(texts).to_numpy())
        flat_indices, counts = np.unique(
            (rows * len(self.terms) + columns)[columns >= 0], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, len(self.terms))
        values = (1 + np.log(counts)) * self.idf[columns]
        return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode term lists as unit vectors. A list with no known terms yields a zero vector."""
        rows, columns, values = self.weigh(texts)
        projections = [
            np.bincount(rows, values * direction[columns], len(texts))
            for direction in self.directions
        ]
        return l2_normalize(np.column_stack(projections))


def with_hashed_terms(
    df: DataFrame, column: str, keep_columns: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Select `keep_columns` and add `terms`, the hash bucket of each token in `column` after stripping markup."""
    buckets = transform(
        tokenize(plain_text(column)),
        lambda term: pmod(xxhash64(term), NUM_TERM_BUCKETS).cast("int"),
    )
    return repartition_small_input(df.select(*keep_columns, column)).select(
        *keep_columns, buckets.alias("terms")
    )


def train(texts: DataFrame, dim: int = 64, passes: int = 3) -> LatentModel:
    """Fit an LSA model with `dim` components on the `terms` column of `texts`.

    `texts` is read once for the vocabulary and once per pass, so it should be materialized.
    """
    # Append a null sentinel term to every text, so its count is the total number of texts.
    doc_terms = texts.selectExpr(
        "explode(array_append(array_distinct(terms), int(NULL))) AS term"
    )
    vocabulary = (
        doc_terms.groupBy("term")
        .count()
        .toArrow()
        .sort_by("term", null_placement="at_start")
    )
    doc_freqs = vocabulary["count"].to_numpy()
    terms = vocabulary["term"].combine_chunks()[1:]
    idf = np.log((doc_freqs[:1] + 1) / doc_freqs[1:])

    directions = np.zeros((dim, len(terms)))
    if len(terms):
        basis = np.random.default_rng(SEED).standard_normal(
            (dim + OVERSAMPLING_DIMS, len(terms))
        )
        for _ in range(passes):
            basis = _orthonormalize(
                _power_iteration_step(
                    texts, LatentModel(terms, idf, TRANSFER_DTYPE(basis))
                )
            )
        directions[: len(basis)] = basis[:dim]
    return LatentModel(terms, idf, directions)


def encode(texts: DataFrame, model: LatentModel) -> DataFrame:
    """Replace `terms` with the term count `n_terms` and the `embedding` vector."""

    @arrow_udf("array<double>")
    def embed(terms: pa.Array) -> pa.Array:
        return to_vector_column(model.encode(terms))

    return texts.withColumns(
        {"n_terms": size("terms"), "embedding": embed("terms")}
    ).drop("terms")


def save(spark: SparkSession, model: LatentModel, root: str) -> None:
    """Save the model under `root` as a table with one row per hash bucket in the vocabulary."""
    store = Store(spark, root)
    table = pa.table(
        {
            "term": model.terms,
            "idf": model.idf,
            "vector": to_vector_column(model.directions.T),
        }
    )
    store.replace(TERM_VECTORS, spark.createDataFrame(table))
    store.notes["dim"] = len(model.directions)
    store.publish()


def load(spark: SparkSession, root: str) -> LatentModel:
    """Load a model written by `save`, for encoding tickets or new tasks."""
    store = Store(spark, root)
    table = store.read(TERM_VECTORS).toArrow()
    weights = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), store.notes["dim"])
    )
    return LatentModel(
        table["term"].combine_chunks(), table["idf"].to_numpy(), weights.T.copy()
    )


def _power_iteration_step(texts: DataFrame, model: LatentModel) -> np.ndarray:
    """For each direction, sum the TF-IDF vectors of all texts, weighted by their projection onto it."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(model.directions.shape)
        for batch in batches:
            rows, columns, values = model.weigh(batch["terms"])
            for total, direction in zip(sums, model.directions):
                projections = np.bincount(rows, values * direction[columns])
                total += np.bincount(
                    columns, values * projections[rows], len(direction)
                )
        yield pa.record_batch(
            {
                "direction": np.arange(len(sums)),
                "total": [row.tobytes() for row in TRANSFER_DTYPE(sums)],
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(partial.as_buffer(), TRANSFER_DTYPE).astype(np.float64)
                for partial in batch["total"]
            )
        yield pa.record_batch(
            {
                "direction": batch["direction"][:1],
                "total": [TRANSFER_DTYPE(total).tobytes()],
            }
        )

    schema = "direction bigint, total binary"
    # Each task emits a model-sized matrix, so coalesce to a few partitions per core.
    coalesced = texts.select("terms").coalesce(
        4 * texts.sparkSession.sparkContext.defaultParallelism
    )
    sums = (
        coalesced.mapInArrow(compute_partial_sums, schema)
        .groupBy("direction")
        .applyInArrow(merge_partial_sums, schema)
    )
    totals = sums.toArrow().sort_by("direction")["total"]
    return np.array(
        [np.frombuffer(total.as_buffer(), TRANSFER_DTYPE) for total in totals],
        np.float64,
    )


def _orthonormalize(directions: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the row space, ordered by descending singular value."""
    eigenvalues, eigenvectors = np.linalg.eigh(directions @ directions.T)
    nonzero_indices = np.flatnonzero(eigenvalues > eigenvalues[-1] * 1e-12)[::-1]
    return (
        eigenvectors[:, nonzero_indices] / np.sqrt(eigenvalues[nonzero_indices])
    ).T @ directions
