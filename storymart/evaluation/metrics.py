"""Benchmark metrics, computed across any number of runs and models at once.

A *trial* is one text sent twice to one model in one run. An *item* is a trial in which both calls succeeded.
The metric functions take the output of `measure_trials`; materialize it if it is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from storymart.functions.sql import exprs
from storymart.functions.text import word_count
from storymart.functions.vectors import cosine, l2_norm
from storymart.operators.ranking import get_percentile_rows, with_group_position
from storymart.operators.similarity import nearest, pairwise_cosine
from storymart.runtime import run_concurrently, union_all

MODEL_KEY = ["run_id", "model_id"]
TRIAL_KEY = [*MODEL_KEY, "group_id"]

ITEM_MEASURES = (
    "text_char_len",
    "text_word_len",
    "embedding_dim",
    "latency_ms",
    "l2_norm",
    "self_consistency_cosine",
)

# The metrics stored for each model, and the four included in its summary.
METRIC_NAMES = (
    "avg_latency_ms",
    "p95_latency_ms",
    "avg_l2_norm",
    "std_l2_norm",
    "avg_self_consistency_cosine",
    "min_self_consistency_cosine",
    "avg_pairwise_cosine",
    "std_pairwise_cosine",
    "nn_project_hit_at_1",
)
SUMMARY_METRICS = {
    "avg_latency_ms": "avg_latency_ms",
    "p95_latency_ms": "p95_latency_ms",
    "consistency": "avg_self_consistency_cosine",
    "hit_at_1": "nn_project_hit_at_1",
}


def compute_trial_measures(trials: DataFrame) -> DataFrame:
    """Compute `failed` and the `ITEM_MEASURES` for each trial, keeping its ids and first embedding as `vector`."""
    return trials.select(
        *exprs(
            *TRIAL_KEY, "project_id", "partner_id", "called_at", "vector_1 AS vector"
        ),
        expr("vector_1 IS NULL OR vector_2 IS NULL AS failed"),
        expr("length(embedding_text) AS text_char_len"),
        word_count("embedding_text").alias("text_word_len"),
        expr("size(vector_1) AS embedding_dim"),
        expr("(latency_1_ms + latency_2_ms) / 2 AS latency_ms"),
        l2_norm("vector_1").alias("l2_norm"),
        cosine("vector_1", "vector_2").alias("self_consistency_cosine"),
    )


def measure_trials(trials: DataFrame) -> DataFrame:
    """Compute the trial measures and deduplicate by trial key.

    Computing the measures first keeps the texts and second embeddings out of the shuffle.
    """
    return compute_trial_measures(trials).dropDuplicates(TRIAL_KEY)


def compute_item_stats(measures: DataFrame) -> DataFrame:
    """Return each item's measures and `ordinal`, the rank of its text by group id among all texts in the run."""
    ordinals = with_group_position(
        measures.select("run_id", "group_id").distinct(), ["run_id"], ["group_id"]
    )
    items = measures.filter("NOT failed").join(ordinals, ["run_id", "group_id"])
    return items.selectExpr(
        *TRIAL_KEY,
        "int(position) AS ordinal",
        "project_id",
        "partner_id",
        *ITEM_MEASURES,
    )


def find_nearest_neighbours(measures: DataFrame) -> DataFrame:
    """Find each item's exact nearest neighbour within its run and model, and add a `same_project` flag."""
    items = measures.filter("NOT failed")
    queries = items.selectExpr(
        *MODEL_KEY, "group_id AS query_id", "project_id", "vector"
    )
    corpus = items.selectExpr(
        *MODEL_KEY, "group_id AS match_id", "project_id AS match_project_id", "vector"
    )
    return nearest(queries, corpus, 1, by=MODEL_KEY, exclude_self=True).selectExpr(
        *MODEL_KEY,
        "query_id AS group_id",
        "match_id AS neighbour_id",
        "cosine",
        "project_id = match_project_id AS same_project",
    )


def hit_at_1(measures: DataFrame) -> DataFrame:
    """Compute hit@1 per run and model: the fraction of items whose nearest neighbour is in the same project.

    Pairs where either project is null are excluded.
    """
    counts = (
        "count_if(NOT failed) AS n_items",
        "count(same_project) AS n_counted",
        "count_if(same_project) AS n_hits",
    )
    return (
        union_all(
            [measures.select(*MODEL_KEY, "failed"), find_nearest_neighbours(measures)]
        )
        .groupBy(*MODEL_KEY)
        .agg(*exprs(*counts))
        .selectExpr("*", "n_hits / greatest(n_counted, 1) AS hit_at_1")
    )


def compute_pairwise_cosine_stats(measures: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of pairwise cosine similarity per run and model.

    Both are 0 when there are no item pairs.
    """
    items = measures.filter("NOT failed").selectExpr(
        *MODEL_KEY, "group_id AS id", "vector"
    )
    return (
        measures.select(*MODEL_KEY)
        .distinct()
        .join(pairwise_cosine(items, MODEL_KEY), MODEL_KEY, "left")
        .selectExpr(
            *MODEL_KEY,
            "coalesce(n, 0) AS n_items",
            "coalesce(n * (n - 1) DIV 2, 0) AS n_pairs",
            "coalesce(mean, 0) AS avg_pairwise_cosine",
            "coalesce(deviation, 0) AS std_pairwise_cosine",
        )
    )


def compute_model_metrics(
    measures: DataFrame, metric_names: tuple[str, ...] = METRIC_NAMES
) -> DataFrame:
    """Return one row per run, model and requested metric. Values are 0 for a model whose calls all failed.

    The p95 latency is always an observed value, never interpolated.
    """
    basic_aggs = {
        "avg_latency_ms": "avg(latency_ms)",
        "avg_l2_norm": "avg(l2_norm)",
        "std_l2_norm": "stddev_pop(l2_norm)",
        "avg_self_consistency_cosine": "avg(self_consistency_cosine)",
        "min_self_consistency_cosine": "min(self_consistency_cosine)",
    }

    def compute_basic_metrics() -> DataFrame:
        agg_exprs = (
            f"{aggregate} FILTER (WHERE NOT failed) AS {name}"
            for name, aggregate in basic_aggs.items()
        )
        return measures.groupBy(*MODEL_KEY).agg(*exprs(*agg_exprs))

    def compute_p95_latency() -> DataFrame:
        latencies = measures.filter("NOT failed").selectExpr(
            *TRIAL_KEY, "latency_ms AS p95_latency_ms"
        )
        return get_percentile_rows(
            latencies, MODEL_KEY, "p95_latency_ms", "group_id", 95
        )

    expensive_steps = {
        ("p95_latency_ms",): compute_p95_latency,
        (
            "avg_pairwise_cosine",
            "std_pairwise_cosine",
        ): lambda: compute_pairwise_cosine_stats(measures),
        ("nn_project_hit_at_1",): lambda: hit_at_1(measures).withColumnRenamed(
            "hit_at_1", "nn_project_hit_at_1"
        ),
    }
    required_steps = [
        step
        for outputs, step in expensive_steps.items()
        if set(outputs) & set(metric_names)
    ]
    return (
        union_all(
            run_concurrently(
                measures.sparkSession, compute_basic_metrics, *required_steps
            )
        )
        .groupBy(*MODEL_KEY)
        .agg(*exprs(*(f"coalesce(max({name}), 0) AS {name}" for name in metric_names)))
        .unpivot(MODEL_KEY, list(metric_names), "metric_name", "metric_value")
    )


def summarize_models(metrics: DataFrame) -> DataFrame:
    """Pivot long-format metrics to one row per run and model, with the `SUMMARY_METRICS` and `n_metrics`.

    `rank_no` orders the models within each run by `model_id`.
    """
    pivot_exprs = (
        f"double(max(metric_value) FILTER (WHERE metric_name = '{metric}')) AS {column}"
        for column, metric in SUMMARY_METRICS.items()
    )
    pivoted = metrics.groupBy(*MODEL_KEY).agg(
        *exprs(*pivot_exprs, "count(*) AS n_metrics")
    )
    rank_no = row_number().over(Window.partitionBy("run_id").orderBy("model_id"))
    return pivoted.select(
        *MODEL_KEY, rank_no.alias("rank_no"), *SUMMARY_METRICS, "n_metrics"
    )


def compute_model_agreement(measures: DataFrame) -> DataFrame:
    """Compute how often each pair of models in a run returns the same nearest neighbour for a text.

    Only the few models that encoded a given text are paired; texts are never cross-joined.
    """

    def build_model_pairs(neighbours: DataFrame, *keys: str) -> DataFrame:
        return (
            neighbours.groupBy(*keys)
            .agg(expr("collect_set(struct(model_id, neighbour_id)) AS picks"))
            .selectExpr("run_id", "picks", "explode(picks) AS a")
            .selectExpr(
                "run_id",
                "a",
                "explode(filter(picks, b -> a.model_id < b.model_id)) AS b",
            )
            .selectExpr(
                "run_id",
                "a.model_id AS model_a",
                "b.model_id AS model_b",
                "a.neighbour_id = b.neighbour_id AS same",
            )
        )

    all_pairs = build_model_pairs(
        measures.selectExpr(*MODEL_KEY, "bigint(NULL) AS neighbour_id"), "run_id"
    )
    return (
        union_all(
            [
                all_pairs,
                build_model_pairs(
                    find_nearest_neighbours(measures), "run_id", "group_id"
                ),
            ]
        )
        .groupBy("run_id", "model_a", "model_b")
        .agg(*exprs("count(same) AS n_common", "count_if(same) AS n_same"))
        .selectExpr("*", "try_divide(n_same, n_common) AS agreement")
    )
