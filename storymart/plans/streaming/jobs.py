"""Streaming jobs that backfill from the lake tables in micro-batches and return their output once caught up."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storymart.plans import inputs
from storymart.runtime import new_scratch_path
from storymart.search.hybrid import SUGGESTIONS
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.streaming import monitors, search, tasks
from storymart.streaming.backfill import backfill
from storymart.warehouse.loads import GROUPS


def stream_task_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change stream into the task table and return the current tasks."""
    root = output or new_scratch_path(spark, "tasks")
    tasks.seed_tasks(inputs.tasks(spark, data_dir), root)
    backfill(
        partial(tasks.start_task_upserts, root=root), inputs.changes(spark, data_dir)
    )
    return tasks.read_current_tasks(Store(spark, root))


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the warehouse from the change stream and return the group table."""
    root = inputs.create_loaded_warehouse(spark, data_dir, output)
    tasks.seed_tasks(inputs.tasks(spark, data_dir), root)
    start_query = partial(
        tasks.start_warehouse_refresh, links=inputs.links(spark, data_dir), root=root
    )
    backfill(start_query, inputs.changes(spark, data_dir))
    return Store(spark, root).read(GROUPS)


def stream_write_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count task edits per day and project from the change stream."""
    root = output or new_scratch_path(spark, "write_activity")
    start_query = partial(
        monitors.start_write_activity,
        root=root,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    backfill(start_query, inputs.changes(spark, data_dir))
    return Store(spark, root).read(monitors.WRITE_ACTIVITY)


def stream_orphan_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect incoming changes that reference a customer or ticket missing from the lake."""
    root = output or new_scratch_path(spark, "orphan_findings")
    targets = {
        "partner_id": read_table(spark, data_dir, "res_partner"),
        "helpdesk_ticket_id": read_table(spark, data_dir, "helpdesk_ticket"),
    }
    backfill(
        partial(monitors.start_orphan_monitor, targets=targets, root=root),
        inputs.changes(spark, data_dir),
    )
    return Store(spark, root).read(monitors.ORPHAN_FINDINGS)


def stream_model_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly failure, latency and stability metrics for each embedding model."""
    root = output or new_scratch_path(spark, "model_health")
    start_query = partial(
        monitors.start_model_health,
        root=root,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    backfill(start_query, read_table(spark, data_dir, "embedding_trial"))
    return Store(spark, root).read(monitors.MODEL_HEALTH)


def stream_ticket_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run search on the ticket stream and return the stored suggestions."""
    root = output or new_scratch_path(spark, "suggestions")
    tickets, vectors = (
        read_table(spark, data_dir, name)
        for name in ("helpdesk_ticket", "group_vector")
    )
    _, index = inputs.build_nodes_and_search_index(spark, data_dir)
    backfill(
        partial(search.start_ticket_search, index=index, vectors=vectors, root=root),
        tickets,
    )
    return Store(spark, root).read(SUGGESTIONS)


def stream_search_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each search's outcome within a one-day window from the search log and feedback streams."""
    root = output or new_scratch_path(spark, "search_outcomes")
    search_log, feedback = (
        read_table(spark, data_dir, name) for name in ("search_log", "search_feedback")
    )
    backfill(partial(search.start_search_outcomes, root=root), search_log, feedback)
    return search.read_search_outcomes(Store(spark, root))
