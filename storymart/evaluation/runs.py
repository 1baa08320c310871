"""Benchmark run storage. A run's header, items and metrics are published and deleted atomically."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from storymart.evaluation.metrics import (
    ITEM_MEASURES,
    MODEL_KEY,
    SUMMARY_METRICS,
    compute_item_stats,
    measure_trials,
    compute_model_metrics,
    summarize_models,
)
from storymart.functions.numbers import to_decimal_checked
from storymart.functions.sql import exprs, string_literal
from storymart.inspection.constraints import ForeignKey, Unique, enforce_constraints
from storymart.operators.joins import prepare_lookup_table
from storymart.operators.ranking import with_group_position
from storymart.runtime import (
    run_concurrently,
    materialize,
    repartition_small_input,
    union_all,
)
from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store
from storymart.warehouse.loads import EMBEDDING_INPUTS

RUNS, ITEMS, METRICS = RUN_TABLES = (
    "benchmark_runs",
    "benchmark_items",
    "benchmark_metrics",
)

RUN_PARTITIONING = id_range_partition_sql("run_id", n_ids=1)

# Storage types for the measure and metric columns.
STORED_TYPES = {
    "latency_ms": "decimal(12,3)",
    "l2_norm": "decimal(18,8)",
    "self_consistency_cosine": "decimal(12,8)",
    "metric_value": "decimal(18,8)",
}
ITEM_COLUMNS = (
    *MODEL_KEY,
    "ordinal",
    "group_id AS hu_group_id",
    "project_id",
    "partner_id",
    *ITEM_MEASURES,
)

RUN_CONSTRAINTS = (
    Unique(RUNS, ("run_id",)),
    Unique(ITEMS, ("run_id", "model_id", "ordinal")),
    Unique(METRICS, ("run_id", "model_id", "metric_name")),
    ForeignKey(ITEMS, ("run_id",), RUNS, ("run_id",), on_delete="c"),
    ForeignKey(METRICS, ("run_id",), RUNS, ("run_id",), on_delete="c"),
)


def next_run_id(store: Store) -> int:
    """Return the highest stored run id plus one, or 1 if there are no runs."""
    return (
        store.read(RUNS).selectExpr("coalesce(max(run_id), 0) + 1").first()[0]
        if RUNS in store
        else 1
    )


def record_runs(store: Store, trials: DataFrame, notes: str | None = None) -> None:
    """Store and publish the runs in `trials`, skipping any that already exist."""
    if RUNS in store:
        trials = trials.join(store.read(RUNS).select("run_id"), "run_id", "left_anti")
    record_new_runs(
        store, materialize(measure_trials(repartition_small_input(trials))), notes
    )


def record_new_runs(
    store: Store, measures: DataFrame, notes: str | None = None
) -> None:
    """Store and publish the runs in the output of `measure_trials`, with one partition per run."""
    headers = measures.groupBy("run_id").agg(
        *exprs(
            "min(called_at) AS created_at",
            f"'{EMBEDDING_INPUTS}' AS source_table",
            "int(count(DISTINCT group_id)) AS sample_size",
            "'embedding_text' AS text_field",
            "sort_array(collect_set(model_id)) AS model_ids",
            f"{string_literal(notes)} AS notes",
        )
    )
    write = (
        store.append
        if RUNS in store
        else partial(store.replace, partitioning=RUN_PARTITIONING)
    )
    written_dfs = run_concurrently(
        store.spark,
        lambda: write(RUNS, headers),
        lambda: write(
            ITEMS,
            _cast_to_stored_types(
                compute_item_stats(measures).selectExpr(*ITEM_COLUMNS)
            ),
        ),
        lambda: write(METRICS, _cast_to_stored_types(compute_model_metrics(measures))),
    )
    # The run ids are new and cannot conflict with existing rows, so only the written rows need validation.
    enforce_constraints(dict(zip(RUN_TABLES, written_dfs)), RUN_CONSTRAINTS)
    store.publish()


def count_rows_by_run(store: Store) -> DataFrame:
    """Count the stored rows per `run_id` as `n_headers`, `n_items` and `n_metrics`."""
    rows = union_all(
        store.read(table).selectExpr("run_id", f"'{table}' AS source")
        for table in RUN_TABLES
    )
    aliases = zip(RUN_TABLES, ("n_headers", "n_items", "n_metrics"))
    return rows.groupBy("run_id").agg(
        *exprs(*(f"count_if(source = '{table}') AS {name}" for table, name in aliases))
    )


def get_run_history(store: Store) -> DataFrame:
    """Return the stored runs with their row counts, ranked by descending run id."""
    headers = store.read(RUNS).select(
        "run_id", "created_at", "model_ids", "sample_size"
    )
    ranked = with_group_position(headers, [], [desc("run_id")]).join(
        count_rows_by_run(store), "run_id"
    )
    return ranked.selectExpr(
        "int(position) AS rank_no", *headers.columns, "n_items", "n_metrics"
    )


def get_run_summary(store: Store, run_id: int) -> DataFrame:
    """Return one summary row per model for a stored run."""
    items, metrics = (
        store.read(table).filter(col("run_id") == run_id) for table in (ITEMS, METRICS)
    )
    item_stats = items.groupBy(*MODEL_KEY).agg(
        *exprs("count(*) AS n", "max(embedding_dim) AS embedding_dim")
    )
    summary = summarize_models(metrics).join(item_stats, MODEL_KEY, "left")
    return summary.selectExpr(
        *MODEL_KEY,
        "coalesce(n, 0) AS n_items",
        "n_metrics",
        "embedding_dim",
        *SUMMARY_METRICS,
    )


def flag_expired_runs(store: Store, keep_days: int = 14) -> DataFrame:
    """Flag each run as `expired` if it was created more than `keep_days` days before the latest run."""
    if keep_days < 0:
        raise ValueError(f"keep_days must not be negative, got {keep_days}")
    headers = store.read(RUNS).select("run_id", "created_at")
    cutoff = headers.selectExpr(f"max(created_at) - INTERVAL {keep_days} DAYS").scalar()
    return headers.withColumn("expired", col("created_at") < cutoff)


def purge_runs(store: Store, run_ids: DataFrame) -> None:
    """Delete the runs listed in the `run_id` column from all three tables, and publish.

    Their partitions become `unused_folders`. Files belonging to other runs are not rewritten.
    """
    delete_keys, metrics = prepare_lookup_table(
        run_ids.select("run_id"), partitions=f"collect_set({RUN_PARTITIONING})"
    )
    if metrics["n_rows"]:
        purge = partial(
            store.update, keys=delete_keys, partitions=metrics["partitions"]
        )
        run_concurrently(store.spark, *(partial(purge, table) for table in RUN_TABLES))
        store.publish()


def _cast_to_stored_types(df: DataFrame) -> DataFrame:
    decimal_columns = (name for name in df.columns if name in STORED_TYPES)
    return df.withColumns(
        {
            name: to_decimal_checked(name, STORED_TYPES[name], name)
            for name in decimal_columns
        }
    )
