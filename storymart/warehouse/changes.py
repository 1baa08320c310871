"""Change detection and merge logic for tasks, groups and stored nodes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from storymart.functions.sql import exprs
from storymart.functions.times import time_literal
from storymart.operators.joins import IdSet, join_null_safe
from storymart.operators.ranking import get_top_k_per_group
from storymart.runtime import union_all
from storymart.sources.watermarks import BEGINNING
from storymart.warehouse.structure import STRUCTURE_COLUMNS
from storymart.warehouse.tasks import SCOPE_START, in_scope

AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
LONG_TEXT_COLUMNS = ("description_raw", "description_clean")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` for each task `id`, ignoring timestamps and arrival order."""
    return get_top_k_per_group(changes, ["id"], [desc("change_id")], 1).drop("rank_no")


def apply_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each task's latest change to `tasks` as a full-row upsert or a delete."""
    unchanged = IdSet.of(changes.filter("id IS NOT NULL"), "id").drop(tasks, "id")
    upserts = get_latest_changes(changes).filter("change_kind != 'delete'")
    return union_all(df.selectExpr(*tasks.columns) for df in (unchanged, upserts))


def apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each assignee link's latest change, leaving one row or none. Links without changes are kept as is."""
    key_cols = ["task_id", "user_id"]
    latest = changes.groupBy(*key_cols).agg(
        expr("max_by(change_kind, change_id) != 'delete' AS is_linked")
    )
    return join_null_safe(links, latest, key_cols, "left_anti").unionByName(
        latest.filter("is_linked").select(key_cols)
    )


def find_reassigned_tasks(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `id` of tasks whose `links` differ from their stored assignees.

    Reassigning a task does not update its `write_date`.
    """
    stored_links = nodes.selectExpr(
        "node_id AS id", "explode(assignee_user_ids) AS user_id", "-1 AS sign"
    )
    signed_links = stored_links.union(links.selectExpr("task_id", "user_id", "1"))
    return (
        signed_links.groupBy("id", "user_id")
        .agg(expr("sum(sign) AS balance"))
        .filter("balance != 0")
        .select("id")
    )


def get_source_watermark(tasks: DataFrame, since: datetime = SCOPE_START) -> datetime:
    """Return the latest `write_date` of the in-scope tasks, or `BEGINNING` if there is none."""
    return (
        tasks.filter(in_scope(since)).selectExpr("max(write_date)").first()[0]
        or BEGINNING
    )


def find_tasks_written_after(tasks: DataFrame, watermark: datetime) -> DataFrame:
    """Return the `id` of each task whose `write_date` is strictly after the watermark. Null dates are excluded."""
    return tasks.filter(col("write_date") > time_literal(watermark)).select("id")


def find_affected_groups(
    old_structure: DataFrame, new_structure: DataFrame, edited_ids: DataFrame
) -> DataFrame:
    """Return the groups to rebuild or remove when `old_structure` is replaced by `new_structure`.

    `by_write_date` is set if a current member's `id` is in `edited_ids`. `by_structure` is set if a task joined
    or left the group, or its hierarchy position or flags changed. This detects moves and deletes, which do not
    update any `write_date` in the task's former group. Unchanged tasks are filtered out before the aggregation.
    """

    def pack_structure(structure: DataFrame, alias: str) -> DataFrame:
        return structure.selectExpr(
            "task_id AS id", f"struct({', '.join(STRUCTURE_COLUMNS[1:])}) AS {alias}"
        )

    current_tasks = pack_structure(new_structure, "new").join(
        edited_ids.selectExpr("id", "true AS edited"), "id", "left"
    )
    changed_tasks = (
        current_tasks.join(pack_structure(old_structure, "old"), "id", "full")
        .selectExpr(
            "id",
            "old.anchor_task_id AS old_group",
            "new.anchor_task_id AS new_group",
            "edited IS NOT NULL AS edited",
            "NOT old <=> new AS moved",
        )
        .filter("edited OR moved")
    )
    # A group is removed if and only if its anchor task is no longer its own anchor.
    group_changes = changed_tasks.selectExpr(
        """stack(2, new_group, edited, moved, false,
                    old_group, false, moved, id = old_group AND NOT id <=> new_group)
           AS (group_id, by_write_date, by_structure, ended)"""
    )
    return (
        group_changes.filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(
            *exprs(
                "bool_or(by_write_date) AS by_write_date",
                "bool_or(by_structure) AS by_structure",
                "NOT bool_or(ended) AS still_exists",
            )
        )
    )


def merge_with_soft_delete(
    stored_nodes: DataFrame, rebuilt_nodes: DataFrame
) -> DataFrame:
    """Return `rebuilt_nodes` plus the stored nodes missing from it, soft-deleted via `is_deleted`.

    `group_deleted` marks deleted nodes whose group was also removed. Soft deletes keep earlier suggestions traceable.
    """
    columns = [
        name
        for name in rebuilt_nodes.columns
        if name not in ("is_deleted", "group_deleted")
    ]
    anchors = rebuilt_nodes.filter("node_id = group_id").selectExpr(
        "node_id AS anchor_id"
    )
    deleted_nodes = stored_nodes.join(
        rebuilt_nodes.select("node_id"), "node_id", "left_anti"
    ).join(anchors, expr("group_id = anchor_id"), "left")
    return union_all(
        [
            rebuilt_nodes.selectExpr(
                *columns, "false AS is_deleted", "false AS group_deleted"
            ),
            deleted_nodes.selectExpr(
                *columns, "true AS is_deleted", "anchor_id IS NULL AS group_deleted"
            ),
        ]
    )


def detect_node_drift(stored_nodes: DataFrame, rebuilt_nodes: DataFrame) -> DataFrame:
    """Return the stored nodes that differ from `rebuilt_nodes`, with the names of the changed columns.

    These are edits that the watermark missed because their `write_date` was null or too early. Descriptions
    are compared by SHA-256 hash to avoid shuffling the full text.
    """
    compare_cols = sorted(
        set(rebuilt_nodes.columns) - {"node_id", *AUDIT_TIMESTAMP_COLUMNS}
    )
    compare_exprs = [
        f"unhex(sha2({name}, 256)) AS {name}" if name in LONG_TEXT_COLUMNS else name
        for name in compare_cols
    ]
    diff_sql = ", ".join(
        f"if(stored.{name} <=> fresh.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        stored_nodes.selectExpr("node_id", *compare_exprs)
        .alias("stored")
        .join(
            rebuilt_nodes.selectExpr("node_id", *compare_exprs).alias("fresh"),
            "node_id",
        )
        .selectExpr(
            "node_id",
            "fresh.group_id",
            "stored.write_date AS stored_write_date",
            "fresh.write_date AS source_write_date",
            f"array_compact(array({diff_sql})) AS changed_columns",
        )
        .filter("size(changed_columns) > 0")
    )
