"""Tests for features, training data, and the quality and toxicity classifiers. The insults are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from storymart.llm.ngrams import HashedNgrams
from storymart.llm.quality import (
    _build_feature_vector,
    fit_linear_svm,
    log_count_ratios,
    train_quality_classifier,
)
from storymart.llm.toxicity import (
    generate_counterfactual_pairs,
    train_toxicity_classifier,
)
from storymart.llm.training import SampleLimit, join_labels
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_labelled_docs,
    generate_text,
    score_texts,
)

TRAINERS = [train_quality_classifier, train_toxicity_classifier]
INSULTS = ["grumbox", "snarfle", "blatherwick"]


def junk(seed: int) -> str:
    words = generate_text(seed, 40).split()
    repeated_words = " ".join(word for word in words[:5] for _ in range(8))
    return ["!! ".join(words).upper(), " | ".join(words), repeated_words][seed % 3]


def make_biased_sentences() -> list[tuple[str, int]]:
    """Return labelled sentences where one identity term appears in most toxic examples and no clean ones."""
    rng = random.Random(1)
    toxic = [
        f"The deaf {generate_text(i, 4)} {rng.choice([*INSULTS, f'rare{i}x'[::-1]])}."
        for i in range(120)
    ]
    toxic += [f"{generate_text(i, 5)} {rng.choice(INSULTS)}." for i in range(200, 220)]
    clean = [
        f"The {rng.choice(['young', 'elderly', 'quiet'])} {generate_text(i, 5)}."
        for i in range(300, 600)
    ]
    return [(text, 1) for text in toxic] + [(text, 0) for text in clean]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abÉ1 \n!.“漢🙂", max_size=30), min_size=1, max_size=4)
)
def test_ngram_counts_match_reference(texts):
    (actual,) = HashedNgrams(bits=44).count(pa.array(texts, pa.string()))
    all_ngrams = set()
    for row, text in enumerate(texts):
        tokens = regex.findall(r"[abÉ1]+|[!.“]+|[漢🙂]", text or "")
        expected = Counter([*tokens, *zip(tokens, tokens[1:])])
        assert sorted(actual.counts[actual.rows == row]) == sorted(expected.values())
        all_ngrams |= set(expected)
    assert len(set(actual.features)) == len(all_ngrams)


def test_ngram_counting_does_not_truncate_long_text():
    batches = list(
        HashedNgrams(bits=44, words=1).count(pa.array(["one", LONG_TEXT, "two more"]))
    )
    assert [batch.counts.sum() for batch in batches] == [1, len(LONG_TEXT.split()), 2]


def test_join_labels_drops_invalid_labels(harsh_spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (None, 1),
        (99, 1),
    ]
    examples = join_labels(
        documents(harsh_spark, EDGE_CASE_ROWS),
        make_df(harsh_spark, "doc_id bigint, label int", *labels),
    )
    assert collect_sorted_rows(examples, "text", "label") == [
        ("", 1),
        ("Twice the same row", 0),
        ("Twice the same row", 0),
    ]


def test_sample_respects_limits_with_duplicate_examples(spark):
    examples = [(f"{i:010}", 0) for i in range(50)] * 3 + [
        (f"{i:02}", 1) for i in range(50)
    ]
    sample = SampleLimit(n_rows=20, n_bytes=100).draw(
        join_labels(*make_labelled_docs(spark, examples))
    )
    assert collect_sorted_rows(sample.groupBy("label").count()) == [(0, 5), (1, 10)]


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    labels = np.array(
        [int(len(set(row) & {0, 1, 2}) + rng.random() > 1.6) for row in rows]
    )
    ratios = log_count_ratios(rng.integers(1, 30, (2, 12)))
    matrix = np.zeros((80, 13))
    for features, row in zip(matrix, rows):
        features[row], features[-1] = _build_feature_vector(row, ratios), 1
    matrix *= 2 * labels[:, None] - 1

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(1 - matrix @ weights, 0).sum()

    ref_weights = np.zeros(13)
    for step in range(1, 20_000):
        ref_weights -= (
            ref_weights - matrix[matrix @ ref_weights < 1].sum(axis=0)
        ) / step
    assert objective(
        np.append(*fit_linear_svm(rows, labels, ratios, 1.0))
    ) == pytest.approx(objective(ref_weights), rel=0.02)


def test_quality_classifier_generalizes_to_unseen_texts(harsh_spark):
    examples = [(generate_text(i, 40), 1) for i in range(150)] + [
        (junk(i), 0) for i in range(200, 260)
    ]
    classifier = train_quality_classifier(
        *make_labelled_docs(harsh_spark, [*examples, (None, 1), ("", 0)])
    )
    assert (
        min(
            score_texts(
                harsh_spark, classifier, (generate_text(i, 60) for i in range(500, 530))
            )
        )
        >= 0.7
    )
    assert max(score_texts(harsh_spark, classifier, map(junk, range(600, 630)))) < 0.5
    long_text = f"{generate_text(700, 60)} " * 3000
    clean_score, junk_suffix_score = score_texts(
        harsh_spark,
        classifier,
        [long_text, " ".join([long_text, *map(junk, range(600, 630))])],
    )
    assert clean_score >= 0.7 > junk_suffix_score
    edge_scores = score_texts(
        harsh_spark, classifier, (text for _, text in EDGE_CASE_ROWS)
    )
    assert (
        edge_scores[0] == edge_scores[1] == edge_scores[2]
        and edge_scores[4] == edge_scores[5]
        and all(0 <= score <= 1 for score in edge_scores)
    )


def test_counterfactual_pairs_swap_whole_word_identity_terms_per_sentence(spark):
    docs = documents(
        spark, [(1, "A Cat met a cat in a catalog. No pets here!\nHen?"), (2, None)]
    )
    assert collect_sorted_rows(
        generate_counterfactual_pairs(docs, [("cat", "dog"), ("hen", "owl", "jay")])
    ) == [
        ("a cat met a cat in a catalog.", "a dog met a dog in a catalog."),
        ("hen?", "jay?"),
        ("hen?", "owl?"),
    ]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    docs, labels = make_labelled_docs(spark, make_biased_sentences())
    texts = [
        "The deaf neighbour waved.",
        "The young neighbour waved.",
        "You “Grumbox”, you snarfle!",
    ]
    assert (
        score_texts(spark, train_toxicity_classifier(docs, labels, pairing=0), texts)[0]
        > 0.5
    )
    identity_score, counterfactual_score, insult_score = score_texts(
        spark, train_toxicity_classifier(docs, labels), texts
    )
    assert (
        identity_score < 0.3
        and abs(identity_score - counterfactual_score) < 0.1
        and insult_score > 0.9
    )


def test_clean_text_neither_inflates_nor_dilutes_toxicity(harsh_spark):
    toxic = [
        (f"{generate_text(i, 60)} {INSULTS[i % 3]} {generate_text(-i, 20)}", 1)
        for i in range(1, 50)
    ]
    classifier = train_toxicity_classifier(
        *make_labelled_docs(
            harsh_spark, toxic + [(generate_text(i, i), 0) for i in range(50, 400)]
        )
    )
    assert (
        max(score_texts(harsh_spark, classifier, (text for _, text in EDGE_CASE_ROWS)))
        < 0.5
    )
    assert (
        min(
            score_texts(
                harsh_spark, classifier, [f"{LONG_TEXT} snarfle", "Blatherwick."]
            )
        )
        > 0.5
    )


def test_class_balancing_detects_insult_with_few_positive_labels(spark):
    toxic = [(f"{generate_text(i, 30)} grumbox", 1) for i in range(2)]
    docs, labels = make_labelled_docs(
        spark, toxic + [(generate_text(i, 30), 0) for i in range(600)]
    )
    texts = ["You grumbox!", *(generate_text(i, 30) for i in range(700, 750))]
    insult_score, *clean_scores = score_texts(
        spark, train_toxicity_classifier(docs, labels), texts
    )
    assert insult_score > 0.9 and max(clean_scores) < 0.5
    assert (
        score_texts(
            spark, train_toxicity_classifier(docs, labels, balanced=False), texts
        )[0]
        < insult_score
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_training_is_independent_of_row_order_and_spark_config(
    spark, harsh_spark, train
):
    examples = make_biased_sentences()
    texts = [text for text, _ in examples[::20]]
    baseline_scores = score_texts(
        spark, train(*make_labelled_docs(spark, examples)), texts
    )
    assert (
        score_texts(
            harsh_spark, train(*make_labelled_docs(harsh_spark, examples[::-1])), texts
        )
        == baseline_scores
    )


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    ("examples", "low", "high"), [([], 0.49, 0.5), ([("a", 0), ("b", 0)], 0, 0.4)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, train, examples, low, high):
    classifier = train(*make_labelled_docs(spark, examples))
    assert all(
        low <= score <= high
        for score in score_texts(spark, classifier, ["a", "anything", None])
    )
    assert score_texts(spark, classifier, []) == []
