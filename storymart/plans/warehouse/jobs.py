"""Jobs that build, maintain, export and report on the story warehouse."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storymart.functions.times import period_start, time_literal, utc_now
from storymart.inspection.census import row_census
from storymart.plans import inputs
from storymart.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    new_scratch_path,
)
from storymart.sources import exports
from storymart.sources.ingest import ingest_dump
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.sources.watermarks import read_watermark
from storymart.warehouse import changes, reports, structure, tables, tasks
from storymart.warehouse.loads import (
    GROUPS,
    NODES,
    DEFAULT_PROCESS_NAME,
    LoadReport,
    load_warehouse,
    write_affected_groups,
)


def source_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ERP dump using the declared schemas and return the row count of each stored table."""
    return row_census(
        ingest_dump(spark, data_dir, output or new_scratch_path(spark, "lake"))
    )


def assignee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the users assigned to each task."""
    return tasks.collect_assignees(inputs.links(spark, data_dir))


def raw_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope tasks with their assignees."""
    return tasks.raw_tasks(inputs.tasks(spark, data_dir), inputs.links(spark, data_dir))


def task_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root and depth of each in-scope task."""
    return structure.task_hierarchy(inputs.tasks(spark, data_dir))


def task_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's anchor and flag whether the task is a story or a container."""
    return structure.task_structure(inputs.tasks(spark, data_dir))


def hierarchy_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with a missing parent or a cycle in their parent chain."""
    return structure.find_hierarchy_defects(inputs.tasks(spark, data_dir))


def node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse node table."""
    return tables.node_table(inputs.build_members(spark, data_dir))


def group_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse group table with each story's ownership, size, hours and progress."""
    return tables.group_table(inputs.build_members(spark, data_dir))


def group_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's customer, its provenance and whether the members have conflicting customers."""
    facts = tables.build_group_facts(
        structure.build_group_members(inputs.tasks(spark, data_dir))
    )
    return facts.select("group_id", "partner_id", *tables.PARTNER_PROVENANCE_COLUMNS)


def ticket_group_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked groups and hours spent for each support ticket."""
    nodes = tables.node_table(
        structure.build_group_members(inputs.tasks(spark, data_dir))
    )
    return reports.build_ticket_group_links(
        nodes, read_table(spark, data_dir, "helpdesk_ticket")
    )


def project_partner_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stories, hours, tickets and assignees by project and customer."""
    members = inputs.build_members(spark, data_dir)
    partners = read_table(spark, data_dir, "res_partner")
    member_refs = members.selectExpr(
        "group_id", "helpdesk_ticket_id", "distinct_assignee_ids AS assignee_user_ids"
    )
    return reports.aggregate_project_partner_effort(
        tables.build_group_facts(members), member_refs, partners
    )


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up size, story count and hours over each task's subtree."""
    return reports.build_subtree_rollup(
        tables.node_table(structure.build_group_members(inputs.tasks(spark, data_dir)))
    )


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw task view as CSV and read the files back."""
    raw_df = raw_tasks(spark, data_dir)
    output_path = output or new_scratch_path(spark, "raw_tasks_csv")
    exports.write_csv(raw_df, output_path)
    return exports.read_csv(spark, output_path, raw_df.schema)


def export_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the group table as JSON records and read the files back."""
    groups = group_table(spark, data_dir)
    output_path = output or new_scratch_path(spark, "groups_json")
    exports.write_json(groups, output_path)
    return exports.read_json(spark, output_path, groups.schema)


def task_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the task snapshot, write the result as a new table and read it back."""
    return inputs.build_current_tasks(spark, data_dir)


def affected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups to rebuild or delete due to changes since the snapshot, with the reason for each."""
    snapshot_tasks = inputs.tasks(spark, data_dir)
    current_tasks = changes.apply_changes(
        snapshot_tasks, inputs.changes(spark, data_dir)
    )
    old_structure, new_structure, watermark = run_concurrently(
        spark,
        lambda: structure.task_structure(snapshot_tasks),
        lambda: structure.task_structure(current_tasks),
        lambda: changes.get_source_watermark(snapshot_tasks),
    )
    return changes.find_affected_groups(
        old_structure,
        new_structure,
        changes.find_tasks_written_after(current_tasks, watermark),
    )


def node_soft_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the current nodes into the snapshot's node table, soft-deleting nodes that no longer exist."""

    def build_history_nodes(source_tasks: DataFrame) -> DataFrame:
        nodes = tables.node_table(structure.build_group_members(source_tasks))
        return nodes.select(
            "node_id", "group_id", "parent_id", "depth", "state", "write_date"
        )

    snapshot_tasks = inputs.tasks(spark, data_dir)
    store = Store(spark, output or new_scratch_path(spark, "node_history"))
    stored_nodes, current_nodes = run_concurrently(
        spark,
        lambda: store.replace(NODES, build_history_nodes(snapshot_tasks)),
        lambda: materialize(
            build_history_nodes(
                changes.apply_changes(snapshot_tasks, inputs.changes(spark, data_dir))
            )
        ),
    )
    store.replace(NODES, changes.merge_with_soft_delete(stored_nodes, current_nodes))
    store.publish()
    return store.read(NODES)


def warehouse_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full warehouse load from the snapshot and return the load report."""
    root = output or new_scratch_path(spark, "warehouse")
    report = load_warehouse(
        inputs.tasks(spark, data_dir), inputs.links(spark, data_dir), root
    )
    return create_local_df(spark, [asdict(report)], LoadReport.SCHEMA).selectExpr(
        "mode",
        "group_rows",
        "node_rows",
        "watermark_after AS watermark",
        "elapsed_seconds",
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an incremental load on the snapshot warehouse and return its groups with a `rebuilt` flag."""
    root, current_tasks = inputs.prepare_incremental_load(spark, data_dir, output)
    report = load_warehouse(
        current_tasks, inputs.links(spark, data_dir), root, "incremental"
    )
    return _mark_rebuilt(Store(spark, root).read(GROUPS), report)


def assignee_change_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load assignee changes, which the watermark does not detect, and return each group's updated assignees."""
    root = inputs.create_loaded_warehouse(spark, data_dir, output)
    links = changes.apply_link_changes(
        inputs.links(spark, data_dir), read_table(spark, data_dir, "assignee_change")
    )
    report = load_warehouse(
        inputs.tasks(spark, data_dir), links, root, "incremental", check_assignees=True
    )
    return _mark_rebuilt(Store(spark, root).read(GROUPS), report).select(
        "group_id", "assignee_user_ids", "rebuilt"
    )


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: abort an incremental load after it has written its rows, then rerun it."""
    root, current_tasks = inputs.prepare_incremental_load(spark, data_dir, output)
    links = inputs.links(spark, data_dir)
    uncommitted_store = Store(spark, root)
    resolved_structure = structure.resolve_structure(
        structure.extract_structure_inputs(current_tasks)
    )
    write_affected_groups(
        uncommitted_store,
        current_tasks,
        links,
        resolved_structure,
        read_watermark(uncommitted_store, DEFAULT_PROCESS_NAME),
        utc_now(),
    )
    report = load_warehouse(current_tasks, links, root, "incremental")
    return _mark_rebuilt(Store(spark, root).read(NODES), report)


def warehouse_weekly_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full load, then an incremental load for each calendar week in which changes were received."""
    snapshot_tasks, links, change_feed = (
        reader(spark, data_dir)
        for reader in (inputs.tasks, inputs.links, inputs.changes)
    )
    root = output or new_scratch_path(spark, "warehouse")
    week_starts = sorted(
        day
        for (day,) in change_feed.select(period_start("received_at", "week"))
        .distinct()
        .collect()
    )

    def build_tasks_as_of_week_end(week_start: date) -> DataFrame:
        week_end = time_literal(
            datetime.combine(week_start + timedelta(weeks=1), time())
        )
        return changes.apply_changes(
            snapshot_tasks, change_feed.filter(col("received_at") < week_end)
        )

    load_reports = [
        {
            "load_no": 0,
            "week_start": None,
            **asdict(load_warehouse(snapshot_tasks, links, root)),
        }
    ]
    for week_start in week_starts:
        report = load_warehouse(
            build_tasks_as_of_week_end(week_start), links, root, "incremental"
        )
        load_reports.append(
            {"load_no": len(load_reports), "week_start": week_start, **asdict(report)}
        )
    return create_local_df(
        spark, load_reports, f"load_no int, week_start date, {LoadReport.SCHEMA}"
    ).selectExpr(
        "load_no",
        "mode",
        "week_start",
        "* EXCEPT (load_no, mode, week_start, started_at, elapsed_seconds)",
    )


def incremental_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find nodes left stale by an incremental load because their updates were not newer than the watermark."""
    root, current_tasks = inputs.prepare_incremental_load(spark, data_dir, output)
    links = inputs.links(spark, data_dir)
    _, members = run_concurrently(
        spark,
        lambda: load_warehouse(current_tasks, links, root, "incremental"),
        lambda: structure.build_group_members(current_tasks, links),
    )
    return changes.detect_node_drift(
        Store(spark, root).read(NODES), tables.node_table(members)
    )


def _mark_rebuilt(df: DataFrame, report: LoadReport) -> DataFrame:
    return df.withColumn(
        "rebuilt", col("created_at") == time_literal(report.started_at)
    )
