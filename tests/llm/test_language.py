"""Tests for the forward algorithm against brute-force segmentation, and language identification on unseen texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from storymart.llm.language import train_language_identifier
from storymart.llm.lattice import build_trie, iter_lattices
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    b"b ",
    b"",
]
WORDS = ["a", "abab", "ébab", "bbb", "abababa"]

# Synthetic languages.
LANGUAGES = {
    "kal": SYLLABLES,
    "sch": "sch ung ter öl eit ver ach".split(),
    "zho": "жо ни ва ск ой ел".split(),
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (i, piece) for i, piece in enumerate(PIECES) if piece and word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.mark.parametrize("bytes_at_once", [1, 9, 1000])
def test_likelihoods_and_posteriors_match_brute_force(bytes_at_once):
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    seen = []
    for word_slice, lattice in iter_lattices(
        build_trie(PIECES), pa.array(WORDS), bytes_at_once
    ):
        arc_log_probs = np.log(piece_probs)[lattice.piece]
        posteriors = lattice.arc_posteriors(arc_log_probs)
        for i, (word, log_prob) in enumerate(
            zip(WORDS[word_slice], lattice.log_probabilities(arc_log_probs))
        ):
            segmentations = [
                (piece_ids, math.prod(piece_probs[piece_ids]))
                for piece_ids in enumerate_segmentations(f" {word}".encode())
            ]
            total_prob = sum(prob for _, prob in segmentations)
            assert math.exp(log_prob) == pytest.approx(total_prob, rel=1e-9, abs=0)
            expected_counts = sum(
                np.bincount(piece_ids, minlength=len(PIECES)) * prob / total_prob
                for piece_ids, prob in segmentations
            )
            assert np.bincount(
                lattice.piece, posteriors * (lattice.word == i), len(PIECES)
            ) == pytest.approx(expected_counts)
            seen.append(word)
    assert seen == WORDS


def test_identifies_language_of_unseen_and_edge_case_texts(harsh_spark):
    rows = [
        (generate_text(i, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for i in range(10)
    ]
    rows += [rows[0], (None, "kal"), ("123", "digits"), ("unlabelled words", None)]
    identifier = train_language_identifier(
        with_conflicting_columns(
            make_df(harsh_spark, "text string, lang string", *rows)
        )
    )
    assert identifier.languages == list(LANGUAGES)

    expected = {
        generate_text(i, 4, syllables).title(): lang
        for lang, syllables in LANGUAGES.items()
        for i in range(50, 70)
    }
    expected |= {
        None: "und",
        "": "und",
        "12 + 3 🙂": "und",
        generate_text(1, 500, LANGUAGES["zho"]) + LONG_TEXT: "kal",
    }
    docs = documents(harsh_spark, [*enumerate(expected), *EDGE_CASE_ROWS])
    predictions = collect_sorted_rows(
        identifier.predict(docs), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(expected) + len(EDGE_CASE_ROWS)
    for text, lang, score in predictions:
        assert lang == expected.get(text, lang)
        assert score == 0 if lang == "und" else 1 / 3 <= score <= 1


def test_tie_selects_first_language(spark):
    identical_docs = make_df(
        spark, "text string, lang string", ("same words", "b"), ("same words", "a")
    )
    predictions = train_language_identifier(identical_docs, n_passes=1).predict(
        identical_docs
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_language_identifier(make_df(spark, "text string, lang string"))
    assert collect_sorted_rows(
        identifier.predict(documents(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert identifier.predict(documents(spark, [])).collect() == []
