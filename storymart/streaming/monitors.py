"""Streaming monitors for write activity, orphaned foreign keys and model health.

The two aggregation jobs keep deduplication state indefinitely, because duplicates can arrive at any time and late
rows must still be counted. `build_session` therefore uses the RocksDB state store, which keeps that state on disk.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from storymart.evaluation.metrics import TRIAL_KEY, compute_trial_measures
from storymart.functions.sql import exprs, quoted, string_literal
from storymart.runtime import union_all
from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store
from storymart.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    start_aggregation,
    start_store_sink,
)
from storymart.warehouse.tasks import DONE

WRITE_ACTIVITY = "write_activity"
ORPHAN_FINDINGS = "orphan_findings"
MODEL_HEALTH = "model_health"

LATE_AFTER_HOURS = 24
FINDING_SCHEMA = "change_id bigint, column_name string, task_id bigint, bad_value bigint, received_at timestamp_ntz"


def start_write_activity(
    changes: DataFrame,
    root: str,
    state_partitions: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count non-delete task changes per write date and project, with counts of done and late-arriving changes."""
    counts = (
        changes.filter("change_kind != 'delete'")
        .selectExpr(
            "change_id",
            "project_id",
            "state",
            "write_date",
            "received_at",
            "to_date(write_date) AS write_day",
        )
        .dropDuplicates(["change_id"])
        .groupBy("write_day", "project_id")
        .agg(
            *exprs(
                "count(*) AS n_changes",
                f"count_if(state = '{DONE}') AS n_done",
                f"count_if(received_at > write_date + INTERVAL {LATE_AFTER_HOURS} HOURS) AS n_late",
                "max(received_at) AS last_received_at",
            )
        )
    )
    key_columns = ["write_day", "project_id"]
    return start_aggregation(
        counts,
        root,
        WRITE_ACTIVITY,
        key_columns,
        "write_day",
        state_partitions,
        trigger,
    )


def start_model_health(
    trials: DataFrame,
    root: str,
    state_partitions: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count trials and failures per model and hour, and track the latency and consistency of successful trials."""
    hour_start_sql = "CAST(to_date(called_at) AS timestamp_ntz) + make_dt_interval(0, hour(called_at)) AS hour_start"
    hourly_metrics = (
        compute_trial_measures(trials)
        .selectExpr(
            *TRIAL_KEY,
            hour_start_sql,
            "failed",
            "latency_ms",
            "self_consistency_cosine",
        )
        .dropDuplicates(TRIAL_KEY)
        .groupBy("model_id", "hour_start")
        .agg(
            *exprs(
                "count(*) AS n_trials",
                "count_if(failed) AS n_failed",
                "avg(if(failed, NULL, latency_ms)) AS avg_latency_ms",
                "max(if(failed, NULL, latency_ms)) AS max_latency_ms",
                "min(self_consistency_cosine) AS min_consistency",
            )
        )
    )
    key_columns = ["model_id", "hour_start"]
    return start_aggregation(
        hourly_metrics,
        root,
        MODEL_HEALTH,
        key_columns,
        "hour_start",
        state_partitions,
        trigger,
    )


def start_orphan_monitor(
    changes: DataFrame,
    targets: Mapping[str, DataFrame],
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record changes with orphaned foreign keys. `targets` maps each column to the table whose `id` it references."""

    def upsert_findings(store: Store, batch: DataFrame) -> None:
        findings = union_all(
            batch.filter(f"change_kind != 'delete' AND {quoted(column)} IS NOT NULL")
            .selectExpr(
                "change_id",
                f"{string_literal(column)} AS column_name",
                "id AS task_id",
                f"{quoted(column)} AS bad_value",
                "received_at",
            )
            .join(target.select("id"), expr("bad_value = id"), "left_anti")
            for column, target in targets.items()
        )
        store.upsert(ORPHAN_FINDINGS, findings.distinct(), ["change_id", "column_name"])

    tables = {ORPHAN_FINDINGS: (FINDING_SCHEMA, id_range_partition_sql("change_id"))}
    return start_store_sink(
        changes, root, ORPHAN_FINDINGS, upsert_findings, tables, trigger
    )
