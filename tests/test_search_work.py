"""Search does no more work than its exact results need."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from storymart.operators import arrays


@pytest.mark.parametrize("offset", [0, 3])
def test_later_vectors_are_ruled_out_without_sifting_every_score(monkeypatch, offset):
    """With an offset all cosines are negative, so they lie below those of the zeros that fill the last panel."""
    rng = np.random.default_rng(0)
    left = rng.standard_normal((250, 16)) + offset
    right = rng.standard_normal((2040, 16)) - offset
    left[7] = 0
    cosines = arrays.unit_length(left) @ arrays.unit_length(right).T
    queries, corpus = (
        pa.table({"vector": arrays.vector_column(side)}) for side in (left, right)
    )
    monkeypatch.delattr(arrays, "contenders")
    found = arrays.compare_all(
        queries, corpus, 3, np.sort(cosines)[:, -5] - arrays.TIE_SLACK
    )
    asking, rows, scores, ranks = arrays.best_of(found, 3)
    assert list(rows[np.lexsort((ranks, asking))]) == list(
        np.argsort(-cosines, kind="stable")[:, :3].flat
    )
    assert np.allclose(scores, cosines[asking, rows], rtol=0, atol=1e-14)
