"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints within a small Hamming distance."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from storymart.functions.sql import exprs
from storymart.llm.bk_trees import FINGERPRINT_BITS, find_hamming_components
from storymart.llm.rows import ROW_KEY, filter_kept_rows
from storymart.llm.texts import iter_windows
from storymart.operators.joins import join_salted
from storymart.operators.ranking import require_positive
from storymart.runtime import (
    materialize,
    materialize_with_metrics,
    configure_arrow_batch_size,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of the full text as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted.
    A text shorter than `shingle_words` words forms a single shingle. Null, empty and blank texts return 0.
    """

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_fingerprint(text.as_py() or "", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(digests, ">i8").astype(np.int64))

    return simhashes(text)


def _compute_fingerprint(text: str, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for window in iter_windows(text):
        words += window.encode().lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
        words = words[len(bits) :]
    if words and not n_shingles:
        return xxhash.xxh64_digest(b" ".join(words), SEED)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


@dataclass(frozen=True)
class SimHashDedup:
    """Groups rows into connected components, linking fingerprints that differ by at most `max_distance` bits.

    The search is exact, and `shard_size` (the size of each search tree) does not affect results. Duplicate
    fingerprints are searched once. A component's ID is its smallest `doc_id`, which is null only if all are null.
    Texts without words have fingerprint 0 and are linked like any other. Empty input returns no rows.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 512

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words, shard_size=self.shard_size)
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}, got {self.max_distance}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` (bigint) and `component_id` for every row, including duplicates.

        Only `doc_id` and `text` are read.
        """
        df = self._with_keepers(docs)
        return df.selectExpr(
            "row_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest `doc_id` in each component, with all its columns unchanged."""
        df = self._with_keepers(docs)
        decisions = df.groupBy("row_key").agg(
            *exprs("bool_or(keeper = row_key) AS kept", "count(*) AS n_rows")
        )
        return filter_kept_rows(docs, decisions)

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)
        df = docs.select(
            *exprs(ROW_KEY), simhash("text", self.shingle_words).alias("fingerprint")
        )
        df = materialize(df, as_table=True)
        fingerprints, metrics = materialize_with_metrics(
            df.select("fingerprint").distinct(), as_table=True
        )
        components = find_hamming_components(
            fingerprints, metrics["n_rows"], self.max_distance, self.shard_size
        )

        df = join_salted(
            df,
            components.toDF("fingerprint", "component"),
            ["fingerprint"],
            "row_key",
            "left",
        )
        df = materialize(
            df.withColumn("component", coalesce("component", "fingerprint")),
            as_table=True,
        )
        min_key = "min(struct(row_key.doc_id IS NULL, row_key)).row_key AS keeper"
        representatives = (
            df.groupBy("component")
            .agg(*exprs(min_key, "count(*) AS n_members"))
            .filter("n_members > 1")
        )
        df = join_salted(df, representatives, ["component"], "row_key", "left")
        return df.withColumn("keeper", coalesce("keeper", "row_key"))
