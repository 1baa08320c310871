"""Vectorized hashed n-gram counts for the linear classifiers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from storymart.llm.texts import WINDOW_CHARS, iter_windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Character classes. A token is an alphanumeric run, a run of symbols, or a single ideograph or emoji.
BLANK, SIGN, SINGLE, LOWER, UPPER, DIGIT = range(6)
REPEAT_SHAPE = 64

# An odd multiplier (2 ** 64 divided by the golden ratio) and its inverse modulo 2 ** 64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return BLANK
    if unicodedata.east_asian_width(character) == "W" or category == "Cn":
        return SINGLE
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SIGN)
    )


# Code points beyond this lookup table are clipped to its last entry, `SINGLE`.
CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class SparseCounts(NamedTuple):
    """A sparse text-by-feature count matrix in COO format, sorted by row and then by feature."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.n_rows).astype(np.float64)

    def as_lists(self, values: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to `words` tokens into 2 ** `bits` features, with two optional extra feature types.

    `shapes` is the maximum n-gram length for token shapes, such as "capitalized", "symbols" or "repeated token".
    `stems` lists the lengths of the word prefixes to include as separate features.
    """

    bits: int
    words: int = 2
    shapes: int = 0
    stems: tuple[int, ...] = ()
    fold_case: bool = False

    def count(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield feature counts for consecutive batches of whole texts. A null text has no features.

        Very long texts are processed in windows split at whitespace. N-grams do not cross window boundaries.
        """
        batch, n_chars = [], 0
        for value in texts:
            text = value.as_py() or ""
            if batch and n_chars + len(text) > WINDOW_CHARS:
                yield self._count_group(batch)
                batch, n_chars = [], 0
            batch.append(text.lower() if self.fold_case else text)
            n_chars += len(text) + 1
        yield self._count_group(batch)

    def _count_group(self, texts: list[str]) -> SparseCounts:
        chunks = (
            ([window] for window in iter_windows(texts[0]))
            if len(texts) == 1
            else iter([texts])
        )
        keys, counts = np.unique(self._keys(next(chunks)), return_counts=True)
        for chunk in chunks:
            chunk_keys = self._keys(chunk)
            keys, inverse = np.unique(
                np.concatenate([keys, chunk_keys]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, np.ones(len(chunk_keys))])
            )
        return SparseCounts(
            len(texts), keys >> self.bits, keys & (1 << self.bits) - 1, counts
        )

    def _keys(self, texts: list[str]) -> np.ndarray:
        """Return one key per n-gram, with the text index in the high bits and the feature index in the low bits."""
        code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        char_classes = CHAR_CLASSES.take(code_points, mode="clip")
        run_classes = np.minimum(char_classes, LOWER)
        boundaries = (
            np.flatnonzero(
                (run_classes[1:] != run_classes[:-1]) | (run_classes[1:] == SINGLE)
            )
            + 1
        )
        is_token = run_classes[boundaries[:-1]] != BLANK
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        n_tokens = np.diff(
            np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))
        )
        rows = np.repeat(np.arange(len(texts)), n_tokens)

        # A substring's polynomial hash is the difference of two prefix sums, shifted back by its start offset.
        sums = np.cumsum(code_points * np.cumprod(np.full(len(code_points), HASH_BASE)))
        start_sums = sums[starts - 1]
        shifts = np.cumprod(np.full(len(code_points), INVERSE_HASH_BASE))[starts]
        token_hashes = _mix_bits((sums[ends - 1] - start_sums) * shifts)

        features = list(_hash_ngrams(rows, token_hashes, self.words))
        for length in self.stems:
            idx = np.flatnonzero(ends - starts >= length)
            features.append(
                (
                    rows[idx],
                    _mix_bits(
                        ~(
                            (sums[starts[idx] + length - 1] - start_sums[idx])
                            * shifts[idx]
                        )
                    ),
                )
            )
        if self.shapes:
            shapes = (8 * char_classes[starts] + char_classes[ends - 1]).astype(
                np.uint64
            )
            shapes = np.where(char_classes[starts] == SIGN, token_hashes, shapes)
            shapes[1:][
                (token_hashes[1:] == token_hashes[:-1]) & (rows[1:] == rows[:-1])
            ] = REPEAT_SHAPE
            features += _hash_ngrams(rows, _mix_bits(~shapes), self.shapes)
        drop_bits = np.uint64(64 - self.bits)
        return np.concatenate(
            [
                row << self.bits | (hashes >> drop_bits).view(np.int64)
                for row, hashes in features
            ]
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_BASE
    return (values ^ values >> np.uint64(32)) * HASH_BASE


def _hash_ngrams(
    rows: np.ndarray, token_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield rows, token_hashes
    hashes = token_hashes
    for n in range(1, max_n):
        hashes = _mix_bits(hashes[:-1] * HASH_BASE + token_hashes[n:])
        is_same_text = rows[:-n] == rows[n:]
        yield rows[n:][is_same_text], hashes[is_same_text]
