"""A reranker trained on agent feedback to predict which suggestions are useful."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from storymart.functions.times import time_literal
from storymart.runtime import materialize_with_metrics
from storymart.search.kpis import label_suggestions
from storymart.sources.store import Store

SIGNALS = (
    "confidence",
    "vector_score",
    "lexical_score",
    "same_project",
    "same_partner",
)

# Each signal has a value feature and a missing-value indicator, so the model learns a separate weight for nulls.
FEATURES = {
    **{name: f"coalesce(double({name}), 0)" for name in SIGNALS},
    **{f"{name}_missing": f"double({name} IS NULL)" for name in SIGNALS},
}
INTERCEPT = "intercept"
L2_PENALTY = 0.001

Weights = dict[str, float]


def train_reranker(log: DataFrame, feedback: DataFrame, cutoff: datetime) -> Weights:
    """Fit a logistic regression on the searches made and the feedback received before `cutoff`.

    Return all-zero weights if the training set is empty or contains only one class.
    """
    cutoff_lit = time_literal(cutoff)
    labelled = label_suggestions(
        log.filter(col("searched_at") < cutoff_lit),
        feedback.filter(col("received_at") < cutoff_lit),
    )
    features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
    training_df, metrics = materialize_with_metrics(
        labelled.select(features.alias("features"), expr("double(useful) AS label")),
        n_useful="count_if(label = 1)",
    )
    if metrics["n_useful"] in (0, metrics["n_rows"]):
        return dict.fromkeys([INTERCEPT, *FEATURES], 0.0)
    model = LogisticRegression(regParam=L2_PENALTY, tol=1e-4).fit(training_df)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }
    # Round for reproducibility: the last digits depend on task completion order.
    return {name: round(weight, 8) for name, weight in weights.items()}


def rerank(suggestions: DataFrame, weights: Weights) -> DataFrame:
    """Add `p_useful` and a per-search `new_rank`. The input needs `search_id`, `rank_no` and the signal columns."""
    logit_sql = " + ".join(
        f"{weights[name]}D * {feature_sql}"
        for name, feature_sql in {INTERCEPT: "1", **FEATURES}.items()
    )
    rank_window = Window.partitionBy("search_id").orderBy(desc("p_useful"), "rank_no")
    scored = suggestions.selectExpr("*", f"1 / (1 + exp(-({logit_sql}))) AS p_useful")
    return scored.withColumn("new_rank", row_number().over(rank_window))


def save_reranker(spark: SparkSession, weights: Weights, root: str) -> None:
    """Publish the model weights under `root` for later searches."""
    store = Store(spark, root)
    store.notes["reranker"] = weights
    store.publish()


def load_reranker(spark: SparkSession, root: str) -> Weights:
    """Load the latest model weights published under `root`."""
    return Store(spark, root).notes["reranker"]
