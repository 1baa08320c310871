"""Context-triggered piecewise hashing: short fuzzy fingerprints that stay similar when part of a text changes.

A rolling hash over the last seven bytes determines piece boundaries, so an edit only moves nearby boundaries.
Each piece contributes one character to a signature, and signatures are compared by edit distance (Kornblum, 2006).
A piece bounded by the same two contexts as an earlier piece is merged into the next one, so repeated words or
lines are hashed in full but cannot fill up the signature.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    split,
    when,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_PIECES = 64
BYTES_AT_ONCE = 1 << 20

# An odd multiplier (2 ** 64 divided by the golden ratio) that mixes every context byte into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def piecewise_hash(text: Column | str, extended: bool = False) -> Column:
    """Fingerprint the full UTF-8 text as `<block size>:<signature>:<signature at twice that size>`.

    The block size is the smallest of 3, 6, 12, ... for which both signatures have at most 64 pieces, so texts of
    any length are hashed without truncation. Null and empty texts return `3::`.

    Repetitive text has few pieces, so its block size is too small to compare with a more varied version of it.
    `extended` appends a signature for each further doubling, until 64 blocks cover the text's length. If one of
    these sizes produces more than 64 pieces, its signature is empty and never matches.
    """

    @arrow_udf("string")
    def piecewise_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_buffer(), extended)
                for text in texts.fill_null("")
            ],
            pa.string(),
        )

    return piecewise_hashes(text)


def with_fingerprints(docs: DataFrame, extended: bool = False) -> DataFrame:
    """Add or replace the `fingerprint` column of `docs`, keeping all rows including duplicates.

    Only `text` is read, so identical texts get identical fingerprints and nulls in other columns pass through.
    Empty input returns no rows.
    """
    return docs.withColumn("fingerprint", piecewise_hash("text", extended))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 - signature edit distance / longer signature length.

    Signatures are only comparable at the same block size, so the larger of the two sizes is used. If the sizes are
    equal, twice that size is also compared and the higher score is returned. Returns 1 for identical fingerprints,
    0 if they have no block size in common, and null if either is null.
    """
    a, b = split(left, ":"), split(right, ":")
    size_a = a[0].cast("long")
    size_b = b[0].cast("long")

    def compare_signatures(x: Column, y: Column) -> Column:
        return 1 - levenshtein(x, y) / greatest(length(x), length(y), lit(1))

    def compare_across_sizes(
        finer: Column, coarser: Column, size_ratio: Column
    ) -> Column:
        doublings = F.round(log2(size_ratio)).cast("int")
        return coalesce(
            compare_signatures(get(finer, 1 + doublings), coarser[1]), lit(0.0)
        )

    return (
        when(
            size_a == size_b,
            greatest(compare_signatures(a[1], b[1]), compare_signatures(a[2], b[2])),
        )
        .when(size_a < size_b, compare_across_sizes(a, b, size_b / size_a))
        .when(size_a > size_b, compare_across_sizes(b, a, size_a / size_b))
    )


def _compute_fingerprint(buffer: pa.Buffer, extended: bool = False) -> str:
    data = memoryview(buffer)
    # To bound memory, cache rolling hashes only for single-window texts. Otherwise recompute them per block size.
    cached_hashes = list(_rolling_hashes(data)) if len(data) <= BYTES_AT_ONCE else None

    def get_boundaries(size: int) -> np.ndarray:
        return _find_boundaries(cached_hashes or _rolling_hashes(data), size)

    def build_signature(ends: np.ndarray) -> str:
        offsets = [0, *np.sort(ends).tolist(), len(data)] if len(data) else []
        return "".join(
            [
                ALPHABET[xxhash.xxh32_intdigest(data[start:end]) % 64]
                for start, end in pairwise(offsets)
            ]
        )

    block_size = MIN_BLOCK_SIZE
    fine_ends = get_boundaries(block_size)
    coarse_ends = get_boundaries(2 * block_size)
    while max(len(fine_ends), len(coarse_ends)) >= MAX_PIECES:
        block_size *= 2
        fine_ends = coarse_ends
        coarse_ends = get_boundaries(2 * block_size)
    parts, size = [
        str(block_size),
        build_signature(fine_ends),
        build_signature(coarse_ends),
    ], 2 * block_size
    while extended and size * MAX_PIECES < len(data):
        size *= 2
        ends = get_boundaries(size)
        parts.append(build_signature(ends) if len(ends) < MAX_PIECES else "")
    return ":".join(parts)


def _find_boundaries(
    windows: Iterable[tuple[int, np.ndarray]], block_size: int
) -> np.ndarray:
    """Return the interior piece boundaries, unsorted. Stop early once there are too many for a signature."""
    ends = np.empty(0, np.int64)
    pairs = np.empty(0, np.uint64)
    triggers = np.zeros(1, np.uint64)
    for offset, hashes in windows:
        trigger_idx = np.flatnonzero(hashes < (1 << 64) // block_size)
        triggers = np.concatenate([triggers[-1:], hashes[trigger_idx]])
        pairs, first_idx = np.unique(
            np.concatenate([pairs, triggers[:-1] * HASH_MULTIPLIER + triggers[1:]]),
            return_index=True,
        )
        ends = np.concatenate([ends, offset + trigger_idx])[first_idx]
        if len(ends) >= MAX_PIECES:
            break
    return ends


def _rolling_hashes(data: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's first interior offset and the rolling hashes starting at that offset."""
    padded = bytes(CONTEXT_BYTES) + data
    for start in range(0, len(data) - 1, BYTES_AT_ONCE):
        count = min(BYTES_AT_ONCE, len(data) - 1 - start)
        # Overlapping big-endian words emulate a shift register that takes in each byte and drops the oldest.
        registers = np.ndarray(count, ">u8", padded, start, strides=1) << np.uint64(8)
        hashes = (registers + np.uint64(1)) * HASH_MULTIPLIER
        yield start + 1, (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
