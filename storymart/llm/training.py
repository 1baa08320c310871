"""Training data utilities for the classifiers: fold assignment, label joins and size-bounded sampling."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, xxhash64

from storymart.functions.sql import exprs
from storymart.llm.rows import MAX_LOOKUP_BYTES
from storymart.operators.joins import prepare_lookup_table
from storymart.runtime import materialize, configure_arrow_batch_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def join_labels(
    docs: DataFrame, labels: DataFrame, most_per_class: int | None = None
) -> DataFrame:
    """Join `docs` to binary `labels` on `doc_id`, returning `text`, `label`, `draw` (the text hash) and `n_bytes`.

    Null ids, labels other than 0 or 1, and ids with conflicting labels are dropped. Repeated labels are deduplicated
    and null texts become empty strings.
    `most_per_class` caps the ids per class, sampled by hash before the join to avoid shuffling the texts.
    """
    configure_arrow_batch_size(docs.sparkSession)
    grouped = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    valid_labels = grouped.agg(
        *exprs("int(min(label)) AS label", "max(label) AS highest")
    ).filter("label = highest")
    if most_per_class is not None:
        negatives, positives = (
            valid_labels.filter(f"label = {y}").orderBy(xxhash64("doc_id"))
            for y in (0, 1)
        )
        valid_labels = negatives.limit(most_per_class).union(
            positives.limit(most_per_class)
        )
    valid_labels, _ = prepare_lookup_table(
        valid_labels.drop("highest"), MAX_LOOKUP_BYTES
    )
    examples = docs.selectExpr("doc_id", "nvl(text, '') AS text").join(
        valid_labels, "doc_id"
    )
    examples = examples.selectExpr(
        "text", "label", "xxhash64(text) AS draw", "octet_length(text) AS n_bytes"
    )
    return materialize(examples, as_table=True)


@dataclass(frozen=True)
class SampleLimit:
    """Row and byte limits for a training sample. Each class may use up to half of each limit."""

    n_rows: int = 50_000
    n_bytes: int = 32 << 20

    def draw(self, examples: DataFrame) -> DataFrame:
        """Sample distinct, untruncated texts from the output of `join_labels`, by hash for reproducibility."""
        eligible = examples.filter(f"n_bytes <= {self.n_bytes // 2}")
        in_sample = lit(False)
        for label in (0, 1):
            sizes = (
                eligible.filter(f"label = {label}").select("draw", "n_bytes").distinct()
            )
            candidates = sizes.orderBy("draw").limit(self.n_rows // 2).toArrow()
            hashes = candidates["draw"].to_numpy()[
                candidates["n_bytes"].to_numpy().cumsum() <= self.n_bytes // 2
            ]
            if len(hashes):
                in_sample |= (col("label") == label) & (col("draw") <= int(hashes[-1]))
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        return materialize(
            eligible.filter(in_sample).distinct().repartition(min(parallelism, 64))
        )
