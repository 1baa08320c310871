"""Streaming jobs that apply change data capture (CDC) events to the task table and the warehouse built on it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storymart.functions.times import utc_now
from storymart.operators.joins import prepare_lookup_table
from storymart.runtime import run_concurrently, materialize, union_all
from storymart.sources.partitions import id_range_partition_sql, estimate_id_spacing
from storymart.sources.schemas import TASK_COLUMNS
from storymart.sources.store import Store
from storymart.streaming.sinks import AVAILABLE_NOW, Trigger, start_store_sink
from storymart.warehouse.changes import find_affected_groups, get_latest_changes
from storymart.warehouse.loads import STRUCTURE, replace_groups
from storymart.warehouse.structure import (
    KEYWORD_FLAGS,
    extract_structure_inputs,
    resolve_structure,
    select_rooted_tasks,
)
from storymart.warehouse.tasks import SCOPE_START

TASKS = "tasks"


def seed_tasks(tasks: DataFrame, root: str) -> None:
    """Initialize the task table under `root` from a snapshot, unless the table already exists."""
    store = Store(tasks.sparkSession, root)
    if TASKS not in store:
        seed_df = tasks.selectExpr(
            *TASK_COLUMNS, "bigint(NULL) AS last_change_id", "false AS is_deleted"
        )
        partition_sql = id_range_partition_sql("id", estimate_id_spacing(tasks, "id"))
        store.replace(
            TASKS,
            seed_df,
            partition_sql,
            tasks.selectExpr(partition_sql).distinct().count(),
        )
        store.publish()


def read_current_tasks(store: Store) -> DataFrame:
    """Return the non-deleted tasks, each with the `last_change_id` applied to it."""
    return store.read(TASKS).filter("NOT is_deleted").drop("is_deleted")


def merge_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert each task's latest change if it is newer than the stored row, and return the upserted rows.

    Deletes are stored as tombstones, so a late-arriving older upsert cannot restore a deleted task.
    Only the id range partitions that the changes fall in are read and rewritten.
    """
    applied_change_ids = (
        store.read_near(TASKS, changes)
        .filter("last_change_id IS NOT NULL")
        .select("id", "last_change_id")
    )
    new_changes = (
        get_latest_changes(changes)
        .join(applied_change_ids, "id", "left")
        .filter("last_change_id IS NULL OR change_id > last_change_id")
        .selectExpr(
            *TASK_COLUMNS,
            "change_id AS last_change_id",
            "change_kind = 'delete' AS is_deleted",
        )
    )
    return store.upsert(TASKS, new_changes, ["id"])


def start_task_upserts(
    changes: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that merges `changes` into the task table created under `root` by `seed_tasks`."""
    return start_store_sink(
        changes, root, "task_upserts", merge_changes, trigger=trigger
    )


def start_warehouse_refresh(
    changes: DataFrame,
    links: DataFrame,
    root: str,
    since: datetime = SCOPE_START,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that incrementally refreshes the warehouse from `changes`.

    Requires a prior full load and `seed_tasks` into `root`, both from the same snapshot. Changes are applied
    regardless of `write_date`. Each batch parses descriptions only for changed or rebuilt tasks, traverses only
    the affected trees, and rewrites only the affected groups.
    """

    def refresh_batch(store: Store, batch_df: DataFrame) -> None:
        now = utc_now()
        upserted = merge_changes(store, batch_df)
        changed_ids = upserted.selectExpr("id AS task_id")
        old_structure = _read_affected_trees(store, upserted)
        unchanged = old_structure.join(changed_ids, "task_id", "left_anti").selectExpr(
            "task_id AS id", "parent_id", *KEYWORD_FLAGS
        )
        new_structure = resolve_structure(
            union_all(
                [
                    unchanged,
                    extract_structure_inputs(upserted.filter("NOT is_deleted"), since),
                ]
            )
        )
        affected_groups = find_affected_groups(
            select_rooted_tasks(old_structure),
            select_rooted_tasks(new_structure),
            upserted.select("id"),
        )
        candidate_tasks = store.read_near(
            TASKS, new_structure.selectExpr("task_id AS id")
        ).filter("NOT is_deleted")
        run_concurrently(
            store.spark,
            lambda: replace_groups(
                store,
                affected_groups,
                candidate_tasks,
                links,
                select_rooted_tasks(new_structure),
                now,
                since,
            ),
            lambda: store.update(
                STRUCTURE,
                changed_ids.union(new_structure.select("task_id")),
                new_structure,
            ),
        )

    return start_store_sink(
        changes, root, "warehouse_refresh", refresh_batch, trigger=trigger
    )


def _read_affected_trees(store: Store, upserted: DataFrame) -> DataFrame:
    """Return the stored structure rows of all tasks that the upserted rows can affect.

    This covers trees that contain an upserted task or its new parent, trees whose orphaned root references an
    upserted task as its parent, and tasks on or below a cycle. Together with the upserted tasks, this set is
    closed under parent and child links, so resolving it alone gives the same result as resolving all tasks. A
    tree can span any id range, so this is the only step that scans the full structure table, which has no text.
    """
    structure = store.read(STRUCTURE)
    referenced_ids, _ = prepare_lookup_table(
        upserted.selectExpr("explode(array(id, parent_id)) AS named").distinct()
    )
    tree_keys = structure.filter("root_id IS NOT NULL").selectExpr(
        "root_id",
        "explode(if(depth = 0, array_compact(array(task_id, parent_id)), array(task_id))) AS named",
    )
    matched_keys = tree_keys.join(referenced_ids, "named", "left_semi")
    affected_roots, _ = prepare_lookup_table(
        matched_keys.selectExpr("root_id", "true AS touched").distinct()
    )
    return materialize(
        structure.join(affected_roots, "root_id", "left")
        .filter("touched OR root_id IS NULL")
        .drop("touched")
    )
