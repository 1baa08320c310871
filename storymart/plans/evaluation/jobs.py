"""Jobs that benchmark embedding models and manage the benchmark run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from storymart.embeddings.encoders import HashingEncoder
from storymart.embeddings.texts import FULL, build_group_texts
from storymart.evaluation import benchmark, metrics, runs
from storymart.plans import inputs
from storymart.runtime import materialize, new_scratch_path, repartition_small_input
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.warehouse.structure import build_members_for_groups, task_structure
from storymart.warehouse.tables import group_table, node_table

OFFLINE_MODELS = {"model_a": HashingEncoder(64), "model_b": HashingEncoder(32)}


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample of ten full texts used to compare models."""
    return benchmark.select_evaluation_sample(_build_sample_inputs(spark, data_dir))


def embedding_benchmark_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Benchmark the two offline models on the sample, store the run and return its summary."""
    texts = _build_sample_inputs(spark, data_dir)
    root = output or new_scratch_path(spark, "benchmark")
    return benchmark.run_benchmark(
        texts, OFFLINE_MODELS, root, notes="Offline stand-in models"
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every group's full text twice with each offline model and return the timed trials, without sampling."""
    texts = build_group_texts(*inputs.build_groups_and_nodes(spark, data_dir), [FULL])
    model_inputs = texts.select(
        "group_id", "project_id", "partner_id", "embedding_text"
    )
    trials, _ = benchmark.call_models(
        repartition_small_input(model_inputs, "group_id"), OFFLINE_MODELS
    )
    return trials


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lengths, norm, latency and self-consistency for each successful trial."""
    return metrics.compute_item_stats(_read_measured_trials(spark, data_dir))


def nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's nearest neighbour within the same run and model."""
    return metrics.find_nearest_neighbours(
        _materialize_trial_vectors(spark, data_dir)
    ).drop("same_project")


def hit_at_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit@1 per model: the fraction of items whose nearest neighbour is in the same project."""
    return metrics.hit_at_1(_materialize_trial_vectors(spark, data_dir))


def pairwise_cosine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity statistics for each model's vectors."""
    return metrics.compute_pairwise_cosine_stats(
        _materialize_trial_vectors(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-neighbour agreement rate for each pair of models in a run."""
    return metrics.compute_model_agreement(_materialize_trial_vectors(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine benchmark metrics for each run and model."""
    return metrics.compute_model_metrics(
        materialize(_read_measured_trials(spark, data_dir))
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models in each run on latency, consistency and hit rate."""
    summary_metrics = metrics.compute_model_metrics(
        materialize(_read_measured_trials(spark, data_dir)),
        tuple(metrics.SUMMARY_METRICS.values()),
    )
    return metrics.summarize_models(summary_metrics).drop("n_metrics")


def record_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every run with its items and metrics, and return the run history."""
    return runs.get_run_history(_build_run_store(spark, data_dir, output))


def purge_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge runs more than two weeks older than the latest run and count the remaining rows per run."""
    store = _build_run_store(spark, data_dir, output)
    flagged_runs = runs.flag_expired_runs(store)
    runs.purge_runs(store, flagged_runs.filter("expired"))
    return flagged_runs.join(
        runs.count_rows_by_run(store), "run_id", "left"
    ).selectExpr(
        "run_id",
        "created_at",
        "expired AS purged",
        *(
            f"coalesce(n_{record_type}, 0) AS {record_type}_left"
            for record_type in ("headers", "items", "metrics")
        ),
    )


def _read_measured_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.measure_trials(read_table(spark, data_dir, "embedding_trial"))


def _materialize_trial_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _read_measured_trials(spark, data_dir).select(
            *metrics.TRIAL_KEY, "project_id", "failed", "vector"
        )
    )


def _build_run_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Store:
    store = Store(spark, output or new_scratch_path(spark, "benchmark"))
    runs.record_runs(store, read_table(spark, data_dir, "embedding_trial"))
    return store


def _build_sample_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build texts for only the first groups by ID. Full texts are never empty, so these groups are the sample."""
    tasks = inputs.tasks(spark, data_dir)
    structure = task_structure(tasks)
    anchors = structure.filter("task_id = anchor_task_id").selectExpr(
        "task_id AS group_id"
    )
    sample_group_ids = broadcast(
        anchors.orderBy("group_id").limit(benchmark.SAMPLE_SIZE)
    )
    members = build_members_for_groups(tasks, None, structure, sample_group_ids)
    return build_group_texts(group_table(members), node_table(members), [FULL])
