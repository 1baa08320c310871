"""The raw view: the tasks in scope, under the warehouse's names and with their assignees.

Columns that start with `hu_` use the business's abbreviation for a user story.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from storymart.functions.times import time_literal
from storymart.sources.schemas import TASK_COLUMNS

# Older tasks are left out of the warehouse.
SCOPE_START = datetime(2024, 10, 2)

# The ERP's codes for the task states that are counted.
DONE = "1_done"
IN_PROGRESS = "01_in_progress"
CANCELED = "1_canceled"

HOUR_COLUMNS = (
    "allocated_hours",
    "effective_hours",
    "remaining_hours",
    "total_hours_spent",
)


def in_scope(since: datetime = SCOPE_START) -> Column:
    """Whether a task was created at or after `since`. As a filter it reaches the file scan."""
    return col("create_date") >= time_literal(since)


def collect_assignees(links: DataFrame) -> DataFrame:
    """Per `task_id`, the users of its links in ascending order.

    `assignee_user_ids` has one entry per link, repeats kept and nulls last. `distinct_assignee_ids` has
    neither, so a job that reads only that column never gathers a flood of repeated links in one place.
    """
    unnamed = "array_repeat(bigint(NULL), int(count_if(user_id IS NULL)))"
    return links.groupBy("task_id").agg(
        expr(
            f"concat(sort_array(collect_list(user_id)), {unnamed}) AS assignee_user_ids"
        ),
        expr("sort_array(collect_set(user_id)) AS distinct_assignee_ids"),
    )


def get_tasks_with_assignees(
    tasks: DataFrame, links: DataFrame | None = None, since: datetime = SCOPE_START
) -> DataFrame:
    """The `raw_tasks` with `distinct_assignee_ids`. Jobs that have no use for assignees leave `links` out."""
    scoped = tasks.filter(in_scope(since))
    if links is None:
        nobody = expr("CAST(NULL AS array<bigint>)")
        assigned = scoped.withColumns(
            {"assignee_user_ids": nobody, "distinct_assignee_ids": nobody}
        )
    else:
        assigned = scoped.join(collect_assignees(links), expr("id = task_id"), "left")
    return assigned.selectExpr(
        "id AS hu_id",
        "parent_id AS hu_parent_id",
        "project_id",
        "owner_id AS owner_user_id",
        "assignee_user_ids",
        "description AS description_raw",
        *TASK_COLUMNS[TASK_COLUMNS.index("description") + 1 :],
        "distinct_assignee_ids",
    )


def raw_tasks(
    tasks: DataFrame, links: DataFrame, since: datetime = SCOPE_START
) -> DataFrame:
    """The tasks in scope, inactive ones included. `assignee_user_ids` is null for a task without links."""
    return get_tasks_with_assignees(tasks, links, since).drop("distinct_assignee_ids")
