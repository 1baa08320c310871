"""Task hierarchy resolution and group assignment.

A task is *functional* if its description is written as a user story. Its *anchor* is itself if functional,
otherwise its nearest functional ancestor, falling back to its root. Tasks that share an anchor form a *group*.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storymart.inspection.texts import text_flags
from storymart.operators.forest import resolve_hierarchy, detect_cycles
from storymart.operators.joins import IdSet, prepare_lookup_table
from storymart.runtime import union_all
from storymart.warehouse.tasks import SCOPE_START, get_tasks_with_assignees, in_scope

KEYWORD_FLAGS = ("has_feature", "has_scenario", "has_gwt")
STRUCTURE_FLAGS = ("is_container", "is_functional", *KEYWORD_FLAGS)
STRUCTURE_COLUMNS = ("task_id", "anchor_task_id", "root_id", "depth", *STRUCTURE_FLAGS)


def task_hierarchy(tasks: DataFrame, since: datetime = SCOPE_START) -> DataFrame:
    """Return the root and depth of each in-scope task. A task whose parent is missing or out of scope is a root.

    Tasks on or below a parent cycle are excluded; `find_hierarchy_defects` reports them.
    """
    hierarchy = resolve_hierarchy(
        tasks.filter(in_scope(since)).selectExpr("id", "parent_id")
    )
    return hierarchy.filter("root_id IS NOT NULL").selectExpr(
        "id AS task_id", "root_id", "depth"
    )


def extract_structure_inputs(
    tasks: DataFrame, since: datetime = SCOPE_START
) -> DataFrame:
    """Return the inputs to `resolve_structure`: the `id`, `parent_id` and keyword flags of each in-scope task."""
    flagged = text_flags(
        tasks.filter(in_scope(since)), "description", keep=["id", "parent_id"]
    )
    return flagged.selectExpr("id", "parent_id", *KEYWORD_FLAGS)


def resolve_structure(structure_inputs: DataFrame) -> DataFrame:
    """Return the structure columns and `parent_id` for each row from `extract_structure_inputs`.

    Tasks on or below a cycle are kept with a null anchor, root and depth, since a later edit may break the cycle.
    """
    classified = structure_inputs.selectExpr(
        "*", f"{' OR '.join(KEYWORD_FLAGS)} AS is_functional"
    )
    return resolve_hierarchy(classified, marked="is_functional").selectExpr(
        "id AS task_id",
        "coalesce(marked_id, root_id) AS anchor_task_id",
        "root_id",
        "depth",
        "has_child AND NOT is_functional AS is_container",
        "is_functional",
        *KEYWORD_FLAGS,
        "parent_id",
    )


def select_rooted_tasks(structure: DataFrame) -> DataFrame:
    """Select the structure columns for the tasks that resolve to a root."""
    return structure.filter("root_id IS NOT NULL").selectExpr(*STRUCTURE_COLUMNS)


def task_structure(tasks: DataFrame, since: datetime = SCOPE_START) -> DataFrame:
    """Return the anchor, root, depth and flags of each in-scope task that resolves to a root.

    `is_container` marks a task that has children but is not itself a user story.
    """
    return select_rooted_tasks(
        resolve_structure(extract_structure_inputs(tasks, since))
    )


def build_group_members(
    tasks: DataFrame,
    links: DataFrame | None = None,
    structure: DataFrame | None = None,
    since: datetime = SCOPE_START,
) -> DataFrame:
    """Join the raw view to the structure, with the anchor as `group_id`. This feeds the node and group tables.

    Pass `structure` to reuse a precomputed one or to apply a different grouping. Tasks missing from it are dropped.
    """
    if structure is None:
        structure = task_structure(tasks, since)
    group_assignments = structure.withColumnsRenamed(
        {"task_id": "hu_id", "anchor_task_id": "group_id"}
    )
    return get_tasks_with_assignees(tasks, links, since).join(
        group_assignments, "hu_id"
    )


def build_members_for_groups(
    tasks: DataFrame,
    links: DataFrame | None,
    structure: DataFrame,
    groups: DataFrame,
    since: datetime = SCOPE_START,
) -> DataFrame:
    """Run `build_group_members` for only the `group_id` values in `groups`.

    Tasks and links are filtered by member id as they are read, so only member rows are shuffled.
    """
    member_structure, _ = prepare_lookup_table(
        IdSet.of(groups, "group_id").keep(structure, "anchor_task_id")
    )
    member_ids = IdSet.of(member_structure, "task_id")
    member_tasks = member_ids.keep(tasks, "id")
    member_links = None if links is None else member_ids.keep(links, "task_id")
    return build_group_members(member_tasks, member_links, member_structure, since)


def find_hierarchy_defects(
    tasks: DataFrame, since: datetime = SCOPE_START
) -> DataFrame:
    """Return the in-scope tasks that are orphaned or affected by a parent cycle.

    'missing_parent' and 'parent_out_of_scope' mark orphans, which are treated as roots. 'on_cycle' and
    'below_cycle' mark tasks excluded from the warehouse; for these, `cycle_id` is the lowest id on the cycle.
    """
    hierarchy = resolve_hierarchy(
        tasks.filter(in_scope(since)).selectExpr("id", "parent_id")
    )
    orphan_defects = (
        hierarchy.filter("depth = 0 AND parent_id IS NOT NULL")
        .join(tasks.selectExpr("id AS parent"), expr("parent_id = parent"), "left")
        .selectExpr(
            "id",
            "parent_id",
            "if(parent IS NULL, 'missing_parent', 'parent_out_of_scope') AS defect",
        )
    )
    cycle_defects = detect_cycles(hierarchy.filter("root_id IS NULL")).selectExpr(
        "id",
        "parent_id",
        "if(on_cycle, 'on_cycle', 'below_cycle') AS defect",
        "cycle_id",
    )
    return union_all([orphan_defects, cycle_defects]).withColumnRenamed("id", "task_id")
