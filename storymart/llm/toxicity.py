"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Toxic text often targets identity groups, so a naive classifier learns that any mention of a group is toxic. To reduce
this bias, identity terms in labelled sentences are swapped for the other terms in their category, and training
penalizes the squared logit difference. The model is a sparse logistic regression on word, stem and bigram counts. Its
weights are non-negative, so padding a toxic passage with benign text cannot lower its score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    format_string,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    nvl,
    regexp_replace,
    sort_array,
    split,
    xxhash64,
)

from storymart.functions.sql import exprs
from storymart.llm.ngrams import SparseCounts, HashedNgrams
from storymart.llm.training import SampleLimit, join_labels, sigmoid
from storymart.runtime import create_local_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Neutral, lowercase English identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Use a large hash space so that n-grams in long texts are unlikely to collide with a toxic feature.
NGRAMS = HashedNgrams(bits=44, words=2, stems=(4, 5, 6), fold_case=True)
WORD_CHARACTER = r"\p{L}\p{M}\p{N}"

MAX_ITERATIONS = 60
TOLERANCE = 0.01

SPARSE_ROW_SCHEMA = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: the selected n-gram hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the whole text.

        Scoring is deterministic. Null and empty texts get the minimum score.
        """

        @arrow_udf("double")
        def toxicity_scores(texts: pa.Array) -> pa.Array:
            chunks = _count_known_features(texts, self.features)
            logits = [
                chunk.row_sums(self.weights[chunk.features] * np.log1p(chunk.counts))
                for chunk in chunks
            ]
            return pa.array(sigmoid(np.concatenate(logits) + self.intercept))

        return toxicity_scores(text)


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 1.0,
    n_features: int = 8192,
    sample: SampleLimit = SampleLimit(),
    balanced: bool = True,
) -> ToxicityClassifier:
    """Train a classifier on `docs.text` and `labels.label`, joined with `join_labels`.

    The model is fitted on a bounded `sample`, using the `n_features` n-grams most strongly associated with label 1.
    `pairing` weights the mean squared counterfactual logit difference relative to the mean log loss; 0 disables it.
    `sparsity` scales the elastic net penalty. If `balanced`, both classes get the same total weight, as they do in a
    full sample. With few labels, this improves recall at the cost of slightly more false positives.

    Other columns are ignored and texts are deduplicated. If either table is empty, every text scores just under
    0.5. If only one class is present, every score is biased towards that class.
    """
    examples = sample.draw(join_labels(docs, labels, most_per_class=sample.n_rows))
    features, log_ratios = _select_discriminative_features(examples, n_features)

    train_data = examples.select(
        "label", "draw", _to_sparse_row("text", features).alias("row")
    ).toArrow()
    train_data = train_data.sort_by([("label", "ascending"), ("draw", "ascending")])
    deltas = (
        _compute_feature_deltas(
            generate_counterfactual_pairs(examples, identity_terms), features
        )
        .toArrow()
        .sort_by("draw")
    )
    pair_counts = deltas["count"].to_numpy()
    y = train_data["label"].to_numpy()
    class_counts = np.bincount(y, minlength=2)
    sample_weights = (
        class_counts.max() / class_counts[y] if balanced else np.ones(len(y))
    )
    weights, intercept = fit_paired_logistic(
        _SparseColumnMatrix(train_data["row"], len(features)),
        y,
        sample_weights,
        _SparseColumnMatrix(deltas["row"], len(features)),
        pairing * sample_weights.sum() * pair_counts / max(pair_counts.sum(), 1),
        sparsity / log_ratios,
    )
    return ToxicityClassifier(features[weights > 0], weights[weights > 0], intercept)


def generate_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return lowercase (`sentence`, `swapped`) pairs for the sentences in `text` that contain an identity term.

    Each term produces one pair for every other term in its category.
    """
    pairs = [
        {"term": a, "other": b}
        for category in identity_terms
        for a, b in permutations(category, 2)
    ]
    swaps = create_local_df(docs.sparkSession, pairs, "term string, other string")
    all_terms = lit(
        sorted({term for category in identity_terms for term in category})
    ).cast("array<string>")

    sentences = docs.select(
        explode(split(lower("text"), r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    matched_terms = array_intersect(
        split("sentence", f"[^{WORD_CHARACTER}]+"), all_terms
    )
    mentions = sentences.select("sentence", explode(matched_terms).alias("term")).join(
        broadcast(swaps), "term"
    )
    term_pattern = format_string(
        f"(?<![{WORD_CHARACTER}])%s(?![{WORD_CHARACTER}])", "term"
    )
    return mentions.select(
        "sentence",
        regexp_replace("sentence", term_pattern, col("other")).alias("swapped"),
    )


class _SparseColumnMatrix:
    """A compressed sparse column (CSC) matrix built from an Arrow column of type `SPARSE_ROW_SCHEMA`."""

    def __init__(self, rows: pa.ChunkedArray, n_features: int):
        features, values = (
            field.to_numpy() for field in pc.list_flatten(rows).flatten()
        )
        order = np.argsort(features, kind="stable")
        self._rows = pc.list_parent_indices(rows).to_numpy()[order]
        self._features = features[order]
        self._values = values[order].astype(np.float64)
        self._starts = np.searchsorted(self._features, np.arange(n_features + 1))

    def column(self, feature: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self._starts[feature], self._starts[feature + 1])
        return self._rows[entries], self._values[entries]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features,
            self._values * row_weights[self._rows],
            len(self._starts) - 1,
        )


def fit_paired_logistic(
    x: _SparseColumnMatrix,
    y: np.ndarray,
    sample_weights: np.ndarray,
    pair_deltas: _SparseColumnMatrix,
    pair_weights: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression with logit pairing and return the weights w and the intercept.

    Minimizes `sample_weights` @ log loss + `pair_weights` @ (logit difference) ** 2 + `penalties` @ (w + w ** 2 / 2).
    The L2 term spreads weight across correlated features.
    Uses coordinate descent with Newton steps clipped to [-1, 1], skipping zero weights that would stay zero.
    """
    weights = np.zeros(len(penalties))
    logits = np.zeros(len(y))
    logit_diffs = np.zeros(len(pair_weights))
    # Initialize from the smoothed class ratio so the intercept stays finite for an empty or single-class sample.
    intercept = np.log((y.sum() + 0.99) / (len(y) - y.sum() + 1))
    for _ in range(MAX_ITERATIONS if len(weights) else 0):
        residuals = sample_weights * (y - sigmoid(logits + intercept))
        neg_grad = x.column_sums(residuals) - pair_deltas.column_sums(
            2 * pair_weights * logit_diffs
        )
        max_step = 0.0
        for feature in np.flatnonzero((weights > 0) | (neg_grad > penalties)):
            (rows, values), (pairs, deltas) = x.column(feature), pair_deltas.column(
                feature
            )
            probs = sigmoid(logits[rows] + intercept)
            scaled_deltas = 2 * pair_weights[pairs] * deltas
            scaled_x = sample_weights[rows] * values
            penalty = penalties[feature]
            grad = (
                scaled_x @ (probs - y[rows])
                + scaled_deltas @ logit_diffs[pairs]
                + penalty * (1 + weights[feature])
            )
            hessian = (
                (scaled_x * values) @ (probs * (1 - probs))
                + scaled_deltas @ deltas
                + penalty
                + 1e-9
            )
            step = min(max(-grad / hessian, -weights[feature], -1), 1)
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[pairs] += step * deltas
            max_step = max(max_step, abs(step))
        probs = sigmoid(logits + intercept)
        step = np.clip(
            sample_weights
            @ (y - probs)
            / (sample_weights @ (probs * (1 - probs)) + 1e-9),
            -1,
            1,
        )
        intercept += step
        if max(max_step, abs(step)) < TOLERANCE:
            break
    return weights, float(intercept)


def _select_discriminative_features(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most strongly associated with toxic texts and their toxic-to-clean log frequency ratios."""

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in NGRAMS.count(batch["text"]):
                yield pa.record_batch(
                    [chunk.features, labels[chunk.rows]], names=["feature", "label"]
                )
                labels = labels[chunk.n_rows :]

    n_clean, n_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not n_clean or not n_toxic:
        return np.empty(0, np.int64), np.empty(0)
    toxic_fraction = n_toxic / (n_clean + n_toxic)
    log_ratio_sql = f"log((toxic / {toxic_fraction!r}D + 1) / (clean / {1 - toxic_fraction!r}D + 1))"
    top_features = (
        examples.select("text", "label")
        .mapInArrow(extract_ngrams, "feature long, label int")
        .groupBy("feature")
        .agg(*exprs("count_if(label = 0) AS clean", "count_if(label = 1) AS toxic"))
        .withColumn("ratio", expr(log_ratio_sql))
        .filter("toxic > 1 AND ratio > 0.5")
        .orderBy(expr("ratio * sqrt(toxic)").desc(), "feature")
        .limit(n_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _count_known_features(
    texts: pa.Array, features: np.ndarray
) -> Iterator[SparseCounts]:
    """Yield n-gram counts restricted to `features`, with each hash replaced by its index in `features`."""
    for chunk in NGRAMS.count(texts):
        feature_idx = (
            pc.index_in(chunk.features, pa.array(features)).fill_null(-1).to_numpy()
        )
        known_idx = np.flatnonzero(feature_idx >= 0)
        yield SparseCounts(
            chunk.n_rows,
            chunk.rows[known_idx],
            feature_idx[known_idx],
            chunk.counts[known_idx],
        )


def _to_sparse_row(text_col: str, features: np.ndarray) -> Column:
    @arrow_udf(SPARSE_ROW_SCHEMA)
    def sparse_rows(texts: pa.Array) -> pa.Array:
        arrays = []
        for chunk in _count_known_features(texts, features):
            values = np.log1p(chunk.counts).astype(np.float32)
            arrays.append(
                chunk.as_lists(
                    pa.StructArray.from_arrays(
                        [chunk.features, values], ["feature", "value"]
                    )
                )
            )
        return pa.concat_arrays(arrays)

    return sparse_rows(text_col)


def _compute_feature_deltas(pairs: DataFrame, features: np.ndarray) -> DataFrame:
    """Return the distinct feature vector differences (`sentence` - `swapped`) and the `count` of pairs for each."""
    original, swapped = (
        map_from_entries(_to_sparse_row(column, features))
        for column in ("sentence", "swapped")
    )
    # Use a float zero: with an integer, the result type, and therefore the row order, would depend on ANSI mode.
    deltas = map_zip_with(
        original, swapped, lambda _, a, b: nvl(a, lit(0.0)) - nvl(b, lit(0.0))
    )
    nonzero_deltas = sort_array(
        map_entries(map_filter(deltas, lambda _, delta: delta != 0))
    )
    return (
        pairs.select(nonzero_deltas.alias("row"))
        .groupBy("row")
        .count()
        .withColumn("draw", xxhash64("row"))
    )
