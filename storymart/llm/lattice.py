"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_WORD = 256
N_SYMBOLS = 257


def build_trie(pieces: Sequence[bytes]) -> pd.Series:
    """Build a trie that supports vectorized edge lookups.

    Entry i represents node i + 1. Its index is `N_SYMBOLS` times its parent id plus the byte on the incoming edge.
    Its value is the id of the piece that ends at the node, or -1 if there is none. The root is node 0.
    """
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    edges = [node_ids[prefix[:-1]] * N_SYMBOLS + prefix[-1] for prefix in prefixes]
    return pd.Series([piece_ids.get(prefix, -1) for prefix in prefixes], edges)


def iter_lattices(
    trie: pd.Series, words: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    """Split `words` into consecutive chunks of about `chunk_bytes` and yield each chunk's slice and lattice."""
    chunk_ids = np.cumsum(pc.binary_length(words).to_numpy() + 2) // chunk_bytes
    for start, end in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        yield slice(start, end), Lattice(trie, words[start:end])


class Lattice:
    """Segmentation lattice for space-prefixed words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, trie: pd.Series, words: pa.Array):
        lengths = pc.binary_length(words).to_numpy() + 2
        self.last = np.cumsum(lengths) - 1
        self.first = self.last - lengths + 1
        symbols = np.frombuffer(
            f" {'  '.join(words.to_pylist())} ".encode(), np.uint8
        ).astype(np.int64)
        symbols[self.last] = END_OF_WORD

        arcs = []
        start = np.arange(len(symbols))
        node = np.zeros_like(symbols)
        while len(start):
            length = len(arcs) + 1
            node = (
                trie.index.get_indexer(node * N_SYMBOLS + symbols[start + length - 1])
                + 1
            )
            start, node = start[node > 0], node[node > 0]
            piece = trie.to_numpy()[node - 1]
            matches = np.flatnonzero(piece >= 0)
            arcs.append([start[matches], start[matches] + length, piece[matches]])
        start, end, piece = np.hstack(arcs)

        # Arcs with the same length and end offset in their words share no nodes, so they form one vectorized step.
        word = np.repeat(np.arange(len(words)), lengths)[start]
        step = (end - self.first[word]) * len(arcs) + end - start
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self.word = word[order]
        self.steps = [
            slice(*span)
            for span in pairwise(
                np.flatnonzero(np.diff(step[order], prepend=-1, append=-1))
            )
        ]

    def log_probabilities(self, arc_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over segmentations. Input may have a column per model."""
        return self._sweep(arc_log_probs, self.first, self.start, self.end, self.steps)[
            self.last
        ]

    def arc_posteriors(self, arc_log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each arc given its word."""
        forward = self._sweep(
            arc_log_probs, self.first, self.start, self.end, self.steps
        )
        backward = self._sweep(
            arc_log_probs, self.last, self.end, self.start, self.steps[::-1]
        )
        return np.exp(
            forward[self.start]
            + arc_log_probs
            + backward[self.end]
            - forward[self.last][self.word]
        )

    def _sweep(
        self,
        arc_log_probs: np.ndarray,
        start_nodes: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        node_log_probs = np.full(
            (self.last[-1] + 1, *arc_log_probs.shape[1:]), -np.inf, arc_log_probs.dtype
        )
        node_log_probs[start_nodes] = 0
        for arcs in steps:
            incoming = node_log_probs.take(src[arcs], axis=0) + arc_log_probs[arcs]
            node_log_probs[dst[arcs]] = np.logaddexp(
                node_log_probs.take(dst[arcs], axis=0), incoming
            )
        return node_log_probs
