"""Exact deduplication using composable polynomial fingerprints, verified by comparing texts chunk by chunk.

The fingerprint of the bytes b0, b1, ... is their length plus, for each of two primes, the sum of bi * base ** i
modulo that prime. Since hash(left + right) = hash(left) + base ** len(left) * hash(right), the chunks of a large
document can be hashed in separate tasks, shifted by their byte offset and summed in a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    expr,
    lit,
    regexp_replace,
)

from storymart.functions.sql import exprs
from storymart.llm.rows import (
    MAX_LOOKUP_BYTES,
    ROW_KEY,
    get_passthrough_columns,
    filter_kept_rows,
)
from storymart.llm.texts import SPACE
from storymart.operators.joins import join_salted, prepare_lookup_table
from storymart.runtime import (
    materialize,
    materialize_with_metrics,
    configure_arrow_batch_size,
)

# (base, prime modulus) pairs. With moduli below 2 ** 31, the sum over a chunk of up to 2 ** 24 bytes fits in 64 bits.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (998_244_353, 2_147_483_629))
MAX_CHUNK_BYTES = 1 << 24

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "fingerprint")


def normalized_text() -> Column:
    """Normalize `text` for comparison by removing ASCII whitespace and replacing null with an empty string."""
    return regexp_replace(coalesce("text", lit("")), f"{SPACE}+", "")


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates rows with identical `normalized_text`. Neither setting affects the resulting groups.

    Each group keeps the row whose original text has the most code points, with ties broken by the smallest
    `doc_id` (nulls last). Null, empty and blank texts form one group. Fully identical rows all count toward the
    group size, and at most one of them is kept. Empty input returns no rows.
    """

    chunk_bytes: int = 1 << 16
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= MAX_CHUNK_BYTES or any(
            modulus >= 1 << 31 for _, modulus in self.polynomials
        ):
            raise ValueError(
                f"Chunks must have 1 to {MAX_CHUNK_BYTES} bytes, and moduli must be below 2 ** 31"
            )

    def groups(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `fingerprint` and the `carry` columns for each row.

        Other columns are ignored, as are `carry` columns whose names collide with a result column.
        """
        decisions = self._verdicts(docs, get_passthrough_columns(carry, RESULT_COLUMNS))
        rows = decisions.selectExpr(
            "*", "row_key.doc_id", "explode(sequence(1, n_rows)) AS copy_no"
        )
        return (
            rows.withColumn("kept", expr("kept AND copy_no = 1"))
            .select(*RESULT_COLUMNS, "carried.*")
            .drop("_present")
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the deduplicated rows with all columns unchanged."""
        return filter_kept_rows(docs, self._verdicts(docs, []))

    def _verdicts(self, docs: DataFrame, carry: list[str]) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)
        passthrough_sql = (
            f"struct({', '.join(['true AS _present', *carry])}) AS carried"
        )
        texts = docs.selectExpr(ROW_KEY, "text", passthrough_sql)
        fingerprints = materialize(self._fingerprints(texts), as_table=True)
        candidates = (
            _with_keepers(fingerprints)
            .filter("group_size > n_rows")
            .select("row_key", "fingerprint")
        )
        candidates, _ = prepare_lookup_table(candidates, MAX_LOOKUP_BYTES)
        return _with_keepers(
            _resolve_hash_collisions(
                fingerprints,
                self._chunks(texts.drop("carried").join(candidates, "row_key")),
            )
        )

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Explode `text` into one row per `chunk` of its normalized bytes. An empty text yields one empty chunk."""
        offsets = expr(
            f"explode(sequence(0, greatest(length(body) - 1, 0), {self.chunk_bytes}))"
        )
        exploded = texts.withColumn(
            "body", normalized_text().cast("binary")
        ).withColumn("offset", offsets)
        return exploded.withColumn(
            "chunk", expr(f"substr(body, offset + 1, {self.chunk_bytes})")
        ).drop("text", "body")

    def _fingerprints(self, texts: DataFrame) -> DataFrame:
        """Return one row per `row_key` with its `fingerprint`, `n_chars` and input row count."""
        texts = texts.withColumn("n_chars", expr("nvl(length(text), 0)"))
        exceeds_chunk_size = expr(f"nvl(octet_length(text), 0) > {self.chunk_bytes}")
        large_doc_chunks = self._chunks(texts.filter(exceeds_chunk_size)).repartition(
            "row_key", "offset"
        )
        chunks = self._chunks(texts.filter(~exceeds_chunk_size)).union(large_doc_chunks)
        n_rows_sql = "count_if(offset = 0)"
        sum_exprs = [f"sum(length(chunk)) DIV {n_rows_sql}"] + [
            f"sum(CAST(terms[{i}] AS DECIMAL(20))) DIV {n_rows_sql} % {modulus}"
            for i, (_, modulus) in enumerate(self.polynomials)
        ]
        fingerprint_sql = f"concat_ws(':', {', '.join(sum_exprs)}) AS fingerprint"
        return (
            chunks.withColumn("terms", self._shifted_hashes())
            .groupBy("row_key", "n_chars")
            .agg(
                *exprs(
                    fingerprint_sql,
                    f"{n_rows_sql} AS n_rows",
                    "first(carried) AS carried",
                )
            )
        )

    def _shifted_hashes(self) -> Column:
        """Compute hash(`chunk`) * base ** `offset` for each polynomial."""
        polynomials = self.polynomials
        chunk_bytes = self.chunk_bytes

        @arrow_udf("array<long>")
        def shifted_hashes(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
            bases, moduli = np.array(polynomials).T[:, :, None]
            powers = np.ones_like(bases)
            while powers.shape[1] < chunk_bytes:
                powers = np.hstack(
                    [powers, powers[:, -1:] * bases % moduli * powers % moduli]
                )
            terms = []
            for chunk, offset in zip(chunks, offsets.to_pylist()):
                data = np.frombuffer(chunk.as_buffer(), np.uint8)
                hashes = (powers[:, : len(data)] @ data).tolist()
                terms.append(
                    [
                        h * pow(base, offset, prime) % prime
                        for h, (base, prime) in zip(hashes, polynomials)
                    ]
                )
            return pa.array(terms, pa.list_(pa.int64()))

        return shifted_hashes("chunk", "offset")


def _resolve_hash_collisions(fingerprints: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compare the `chunks` of texts that share a fingerprint, and add a suffix to the fingerprints of any that differ.

    Chunks at the same offset are aggregated with min and max, which are equal only if all chunks are identical.
    Each task therefore buffers and shuffles two chunks per offset, regardless of the number or length of duplicates.
    """
    chunk_keys = ["fingerprint", "offset"]
    comparisons = chunks.groupBy(*chunk_keys).agg(
        expr("min(chunk) != max(chunk) AS differ")
    )
    collisions, metrics = materialize_with_metrics(comparisons.filter("differ"))
    if not metrics["n_rows"]:
        return fingerprints
    mismatched_chunks = materialize(
        chunks.join(collisions, chunk_keys, "left_semi").distinct(), as_table=True
    )
    version_sql = (
        "row_number() OVER (PARTITION BY fingerprint, offset ORDER BY chunk) AS version"
    )
    chunk_versions = (
        mismatched_chunks.select(*chunk_keys, "chunk")
        .distinct()
        .selectExpr("*", version_sql)
    )
    variants = (
        join_salted(
            mismatched_chunks, chunk_versions, [*chunk_keys, "chunk"], "row_key"
        )
        .groupBy("row_key")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(offset, version))).version, '.') AS variant"
            )
        )
    )
    resolved_fingerprint = concat_ws("/", "fingerprint", "variant")
    return materialize(
        fingerprints.join(variants, "row_key", "left").withColumn(
            "fingerprint", resolved_fingerprint
        ),
        as_table=True,
    )


def _with_keepers(fingerprints: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, treating rows with the same fingerprint as one duplicate group."""
    canonical_row_sql = (
        "min(struct(-n_chars, row_key.doc_id IS NULL, row_key)).row_key AS keeper"
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        *exprs(canonical_row_sql, "sum(n_rows) AS group_size", "count(*) AS n_keys")
    )
    return (
        join_salted(
            fingerprints,
            groups.filter("n_keys > 1"),
            ["fingerprint"],
            "row_key",
            "left",
        )
        .withColumns(
            {
                "keeper": coalesce("keeper", "row_key"),
                "group_size": coalesce("group_size", "n_rows"),
            }
        )
        .selectExpr("*", "keeper.doc_id AS keep_id", "keeper = row_key AS kept")
    )
