"""Input readers and builders shared across job packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storymart.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_small_input,
)
from storymart.search.hybrid import build_search_index
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.warehouse.changes import apply_changes
from storymart.warehouse.loads import load_warehouse
from storymart.warehouse.structure import build_group_members
from storymart.warehouse.tables import build_group_facts, group_table, node_table


def tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task snapshot."""
    return read_table(spark, data_dir, "project_task")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task-to-assignee link table."""
    return read_table(spark, data_dir, "project_task_user_rel")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task changes captured since the snapshot."""
    return read_table(spark, data_dir, "project_task_change")


def build_current_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes to the task snapshot. The result is materialized because loads read it several times."""
    return materialize(
        apply_changes(tasks(spark, data_dir), changes(spark, data_dir)), as_table=True
    )


def build_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the group members, with their assignees, from the snapshot."""
    return build_group_members(tasks(spark, data_dir), links(spark, data_dir))


def build_groups_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the snapshot's group and node tables from one shared structure, omitting assignees (unused in texts)."""
    members = build_group_members(tasks(spark, data_dir))
    return group_table(members), node_table(repartition_small_input(members, "hu_id"))


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> str:
    """Run a full load of the snapshot into a new warehouse and return its root path."""
    root = output or new_scratch_path(spark, "warehouse")
    load_warehouse(tasks(spark, data_dir), links(spark, data_dir), root)
    return root


def prepare_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> tuple[str, DataFrame]:
    """Build the inputs for an incremental load: the root path of a fully loaded warehouse and the current tasks."""
    root, current_tasks = run_concurrently(
        spark,
        lambda: create_loaded_warehouse(spark, data_dir, output),
        lambda: build_current_tasks(spark, data_dir),
    )
    return root, current_tasks


def build_nodes_and_search_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Store]:
    """Build the snapshot's node table, without assignees, and a new search index over its groups."""
    members = build_group_members(tasks(spark, data_dir))
    nodes = node_table(members)
    return nodes, build_search_index(
        build_group_facts(members), nodes, new_scratch_path(spark, "search_index")
    )
