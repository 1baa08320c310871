"""Embedding models. A model is any picklable callable from a list of texts to one vector per text."""

from __future__ import annotations

import json
import sys
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from storymart.operators.arrays import l2_normalize, to_vector_column

# These models travel with the tasks that use them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]

ENCODE_BATCH_SIZE = 64
TRIGRAM_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class HashingEncoder:
    """An offline stand-in for a real model: a text's byte trigrams, hashed into `dim` values of length 1.

    It measures shared spelling, not meaning (feature hashing, Weinberger et al., 2009).
    """

    dim: int = 64

    @property
    def model(self) -> str:
        return f"hashing-{self.dim}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        padded = pc.binary_join_element_wise(
            "\x02\x02", pa.array(texts, pa.string()), "\x03", ""
        )
        ends = pc.binary_length(padded).to_numpy().cumsum()
        stream = np.frombuffer(padded.buffers()[2], np.uint8, ends[-1])
        cells = np.zeros(len(texts) * self.dim)
        for start in range(0, len(stream) - 2, TRIGRAM_BATCH_SIZE):
            data = stream[start : start + TRIGRAM_BATCH_SIZE + 2].astype(np.uint64)
            owner = np.arange(len(texts)).repeat(
                np.diff(ends.clip(start, start + len(data)), prepend=start)
            )
            hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 0x9E3779B97F4A7C15
            # Weights are real numbers rather than signs, so the trigrams of a text do not cancel to zero.
            weights = ((hashes >> 16 & 0xFFFFFF) - 0xFFFFFF / 2) * (
                owner[:-2] == owner[2:]
            )
            cells += np.bincount(
                owner[2:] * self.dim + (hashes >> 40).astype(np.int64) % self.dim,
                weights,
                len(cells),
            )
        return l2_normalize(cells.reshape(len(texts), self.dim))


@dataclass(frozen=True)
class HttpEncoder:
    """A model behind an HTTP endpoint that takes `{"model", "input"}` and answers `{"embeddings"}`."""

    url: str
    model: str
    timeout_seconds: float = 120

    def __call__(self, texts: list[str]) -> list[list[float]]:
        question = json.dumps({"model": self.model, "input": texts}).encode()
        request = urllib.request.Request(
            self.url, question, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            answer = json.load(response)
        return answer.get("embeddings") or [answer.get("embedding")]


def get_model_name(encoder: Encoder) -> str:
    """What a model is known by in a vector index: its attribute `model`, else the name of its function or class."""
    return getattr(encoder, "model", None) or getattr(
        encoder, "__qualname__", type(encoder).__qualname__
    )


def encode_and_validate(encoder: Encoder, texts: list[str]) -> np.ndarray:
    """The model's answer as a matrix. Anything but one finite vector per text, all of one size, is an error."""
    answer = encoder(texts)
    sizes = (
        []
        if answer is None
        else [0 if vector is None else len(vector) for vector in answer]
    )
    if len(sizes) != len(texts) or 0 in sizes or len(set(sizes)) > 1:
        raise ValueError(
            f"The model did not answer {len(texts)} texts with a vector each; sizes were {sizes}"
        )
    matrix = np.asarray(answer, np.float64)
    if not np.isfinite(matrix).all():
        raise ValueError("The model answered with values that are not finite")
    return matrix


def embed_text(
    text: Column | str, encoder: Encoder, texts_per_call: int = ENCODE_BATCH_SIZE
) -> Column:
    """The model's vector for each whole text. Every task calls the model on its own rows, in batches."""

    @arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        calls = (
            texts[start : start + texts_per_call].to_pylist()
            for start in range(0, len(texts), texts_per_call)
        )
        return to_vector_column(
            np.concatenate([encode_and_validate(encoder, call) for call in calls])
        )

    # Stops the optimizer from copying the call into filters, which would ask the model twice.
    return embed.asNondeterministic()(text)
