"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is a vector of binary n-gram indicators, scaled by the log-count ratio between good and bad texts and
then L2-normalized. The ratios are computed over all labelled texts. The SVM is fitted on a bounded sample by dual
coordinate descent (Hsieh et al., 2008), and its margins are calibrated to probabilities with a sigmoid fitted on
out-of-fold margins (Platt, 1999).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from storymart.llm.ngrams import HashedNgrams
from storymart.llm.training import SampleLimit, join_labels, sigmoid

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NGRAMS = HashedNgrams(bits=20, words=2, shapes=4)
N_FEATURES = 1 << NGRAMS.bits

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 30
TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, whose size is fixed by `N_FEATURES`."""

    tables: Broadcast  # Per-feature ratio ** 2 and ratio * weight
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null and empty texts score `sigmoid(intercept)`.

        Identical texts get identical scores. Each n-gram counts once regardless of frequency, so a very long text
        with features of both classes gets an intermediate score.
        """

        @arrow_udf("double")
        def quality_scores(texts: pa.Array) -> pa.Array:
            squared_ratios, weighted_ratios = self.tables.value
            logits = []
            for chunk in NGRAMS.count(texts):
                norms = np.sqrt(chunk.row_sums(squared_ratios[chunk.features]))
                logits.append(
                    chunk.row_sums(weighted_ratios[chunk.features])
                    / np.where(norms, norms, 1)
                )
            return pa.array(sigmoid(np.concatenate(logits) + self.intercept))

        return quality_scores(text)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    sample: SampleLimit = SampleLimit(),
) -> QualityClassifier:
    """Train a classifier on `docs.text` and `labels.label`, joined with `join_labels`.

    `cost` weights the hinge loss against the L2 penalty. Other columns are ignored. Duplicate rows all count
    towards the ratios but appear only once in the sample. If either table is empty, every text scores 0.5. If only
    one class is present, all scores are biased towards that class.
    """
    examples = join_labels(docs, labels)
    counts = _count_features_by_class(examples)
    rows, classes = _collect_features(sample.draw(examples))

    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        holdout_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in holdout_idx:
            train_counts[classes[i], rows[i]] -= 1
        ratios = log_count_ratios(train_counts)
        weights, bias = fit_linear_svm(
            [rows[i] for i in train_idx], classes[train_idx], ratios, cost
        )
        margins[holdout_idx] = [
            weights[rows[i]] @ _build_feature_vector(rows[i], ratios) + bias
            for i in holdout_idx
        ]
    class_sizes = np.array(
        examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    slope, offset = _fit_sigmoid(margins, classes, class_sizes)

    ratios = log_count_ratios(counts)
    weights, bias = fit_linear_svm(rows, classes, ratios, cost)
    tables = np.array([ratios**2, slope * weights * ratios], np.float32)
    return QualityClassifier(
        docs.sparkSession.sparkContext.broadcast(tables), float(slope * bias + offset)
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Both frequencies get the same additive smoothing, so unseen features are neutral.
    """
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = counts / totals + 1 / totals.min()
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    rows: Sequence[np.ndarray], classes: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus `cost` times the total hinge loss.

    Each step solves exactly for one row's dual variable, clipped to [0, `cost`], and updates the weights to match.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            features = rows[i].astype(np.intp)
            sign = 2.0 * classes[i] - 1
            vector = _build_feature_vector(features, ratios)
            gradient = sign * (weights[features] @ vector + bias) - 1
            dual = min(max(duals[i] - gradient / (vector @ vector + 1), 0), cost)
            if step := dual - duals[i]:
                duals[i], bias, max_gradient = (
                    dual,
                    bias + step * sign,
                    max(max_gradient, abs(gradient)),
                )
                weights[features] += step * sign * vector
        if max_gradient < TOLERANCE:
            break
    return weights, bias


def _build_feature_vector(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    scaled = ratios[features]
    return scaled / (np.sqrt(scaled @ scaled) or 1)


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency by class. Each task emits one count per class and feature."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * N_FEATURES, np.int64)
        for batch in batches:
            classes = batch["label"].to_numpy()
            for chunk in NGRAMS.count(batch["text"]):
                np.add.at(totals, classes[chunk.rows] * N_FEATURES + chunk.features, 1)
                classes = classes[chunk.n_rows :]
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            [cells.astype(np.int32), totals[cells]], names=["cell", "n"]
        )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, "cell int, n long"
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * N_FEATURES, np.int64)
    counts[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return counts.reshape(2, N_FEATURES)


def _collect_features(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the sample's features and classes to the driver, in an order independent of partitioning."""

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                chunk.as_lists(chunk.features.astype(np.int32))
                for chunk in NGRAMS.count(texts)
            ]
        )

    table = sample.select(
        "label", "draw", extract_features("text").alias("features")
    ).toArrow()
    classes = table["label"].to_numpy()
    order = np.lexsort([table["draw"].to_numpy(), classes])
    return [table["features"][i].values.to_numpy() for i in order.tolist()], classes[
        order
    ]


def _fit_sigmoid(
    margins: np.ndarray, classes: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and offset that map margins to log odds, reweighting the sample to match `class_sizes`."""
    sample_sizes = np.bincount(classes, minlength=2)
    prior = np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    if sample_sizes.min() < CALIBRATION_FOLDS:
        return 1.0, prior
    targets = np.where(
        classes, 1 - 1 / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2)
    )
    sample_weights = (class_sizes / class_sizes.sum() / sample_sizes)[classes]
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
        )

    coefs = np.array([0.0, prior])
    for _ in range(50):
        predicted = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (predicted - targets))
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=log_loss)
    # A small sample can produce a negative slope, which would invert the ranking.
    return (coefs[0], coefs[1]) if coefs[0] > 0 else (1.0, prior)
