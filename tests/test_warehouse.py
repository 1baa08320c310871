"""Tests for the task structure, group and node tables, and loads, using a hierarchy small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from storymart.embeddings.inputs import load_inputs, refresh_inputs
from storymart.sources import partitions
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.warehouse.changes import apply_changes, merge_with_soft_delete
from storymart.warehouse.loads import (
    EMBEDDING_INPUTS,
    GROUPS,
    NODES,
    STRUCTURE,
    load_warehouse,
)
from storymart.warehouse.structure import (
    build_group_members,
    extract_structure_inputs,
    task_structure,
)
from storymart.warehouse.tables import group_table, node_table
from tests.building import (
    LATER_DATE,
    WRITE_DATE,
    make_df,
    make_lake_df,
    make_links_df,
    collect_sorted_rows,
    make_task,
    make_tasks_df,
)

FIRST_LOAD = datetime(2026, 1, 1)
SECOND_LOAD = datetime(2026, 1, 2)

TASK_HIERARCHY = {
    row["id"]: row
    for row in (
        make_task(1, None, "<p>Epic</p>", project_id=10, state="01_in_progress"),
        make_task(
            2,
            1,
            "<h1>Feature: login</h1>",
            project_id=10,
            state="1_done",
            allocated_hours=1.005,
            progress=50,
        ),
        make_task(
            3, 2, project_id=9, partner_id=7, state="1_done", allocated_hours=1.005
        ),
        make_task(
            4,
            2,
            "<p>&nbsp;</p>",
            project_id=10,
            partner_id=3,
            state="1_canceled",
            allocated_hours=2,
            progress=25000,
        ),
        make_task(
            5,
            1,
            "Dado a cuando b entonces c",
            partner_id=8,
            state="01_in_progress",
            allocated_hours=4,
            progress=10,
        ),
        make_task(6, 5, "", project_id=10, partner_id=9, state="other"),
        make_task(
            7,
            6,
            "   ",
            project_id=10,
            partner_id=9,
            state="1_done",
            allocated_hours=0.5,
            progress=30,
        ),
        make_task(
            8,
            None,
            "old",
            create_date=datetime(2024, 10, 1, 23, 59, 59),
            write_date=datetime(2030, 1, 1),
        ),
        make_task(9, 8, "forgiven when then", progress=-25000),
    )
}


@pytest.fixture(scope="module")
def assignees(spark):
    return make_links_df(spark, (2, 30), (2, None), (2, 20), (2, 30), (3, 25), (99, 1))


@pytest.fixture(scope="module")
def members(spark, assignees):
    return build_group_members(
        make_tasks_df(spark, *TASK_HIERARCHY.values()), assignees
    )


@pytest.fixture
def loaded(spark, assignees, root):
    load_warehouse(
        make_tasks_df(spark, *TASK_HIERARCHY.values()), assignees, root, now=FIRST_LOAD
    )
    return root


def test_build_task_structure(spark):
    structure_df = task_structure(make_tasks_df(spark, *TASK_HIERARCHY.values()))
    assert collect_sorted_rows(
        structure_df, "task_id", "anchor_task_id", "root_id", "depth", "is_container"
    ) == [
        (1, 1, 1, 0, True),
        (2, 2, 1, 1, False),
        (3, 2, 1, 2, False),
        (4, 2, 1, 2, False),
        (5, 5, 1, 1, False),
        (6, 5, 1, 2, True),
        (7, 5, 1, 3, False),
        (9, 9, 9, 0, False),
    ]


def test_group_table_resolves_partner_and_rounds_after_aggregation(members):
    measures = (
        "string(sum_allocated_hours)",
        "string(avg_progress)",
        "done_nodes",
        "assignee_user_ids",
    )
    assert collect_sorted_rows(
        group_table(members), "group_id", "project_id", "partner_id", *measures
    ) == [
        (1, 10, None, "0.00", "0.00", 0, []),
        (2, 9, 3, "4.01", "999.99", 2, [20, 25, 30]),
        (5, 10, 8, "4.50", "20.00", 1, []),
        (9, None, None, "0.00", "-999.99", 0, []),
    ]


def test_node_table_rounds_values_and_preserves_all_assignee_links(members):
    nodes_df = node_table(members).filter("group_id = 2")
    assert collect_sorted_rows(
        nodes_df,
        "node_id",
        "allocated_hours",
        "progress",
        "assignee_user_ids",
        "description_clean",
    ) == [
        (2, Decimal("1.01"), 50, [20, 30, 30, None], "Feature: login"),
        (3, Decimal("1.01"), 0, [25], ""),
        (4, 2, Decimal("999.99"), None, "&nbsp;"),
    ]


def test_extreme_finite_progress_is_clamped(spark):
    outliers_df = build_group_members(
        make_tasks_df(
            spark, make_task(1, progress=1e300), make_task(2, 1, progress=-1e299)
        )
    )
    assert collect_sorted_rows(node_table(outliers_df), "string(progress)") == [
        ("-999.99",),
        ("999.99",),
    ]
    assert collect_sorted_rows(group_table(outliers_df), "string(avg_progress)") == [
        ("999.99",)
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("effective_hours", 1e10),
        ("allocated_hours", float("nan")),
        ("progress", float("-inf")),
    ],
)
def test_overflow_and_non_finite_values_raise_even_without_ansi_mode(
    harsh_spark, column, value
):
    invalid_df = build_group_members(
        make_tasks_df(harsh_spark, make_task(1, **{column: value}))
    )
    for build_table in (node_table, group_table):
        with pytest.raises(PySparkException, match=f"{column} does not fit"):
            build_table(invalid_df).collect()


def test_structure_scan_uses_column_pruning_and_predicate_pushdown(spark, data_root):
    plan = (
        extract_structure_inputs(
            read_table(spark, str(data_root / "sf0.001"), "project_task")
        )
        ._jdf.queryExecution()
        .sparkPlan()
    )
    scan_metadata = plan.collectLeaves().head().metadata()
    assert "GreaterThanOrEqual(create_date" in scan_metadata.apply("PushedFilters")
    assert scan_metadata.apply("ReadSchema").count(":") == 4


def test_apply_changes_uses_highest_change_id_and_is_idempotent(spark):
    def make_change(
        change_id: int, kind: str, task_id: int, description: str | None = None
    ) -> dict:
        return {
            "change_id": change_id,
            "change_kind": kind,
            "id": task_id,
            "description": description,
        }

    events = [
        make_change(2, "upsert", 1, "back"),
        make_change(1, "delete", 1),
        make_change(4, "delete", 2),
        make_change(3, "upsert", 2),
    ]
    changes_df = make_lake_df(
        spark, "project_task_change", *events, *events, make_change(5, "delete", 77)
    )
    updated_df = apply_changes(
        make_tasks_df(spark, make_task(1), make_task(2), make_task(3, None, "kept")),
        changes_df,
    )
    assert collect_sorted_rows(updated_df, "id", "description") == [
        (1, "back"),
        (3, "kept"),
    ]
    assert collect_sorted_rows(
        apply_changes(updated_df, changes_df)
    ) == collect_sorted_rows(updated_df)


def test_missing_nodes_are_soft_deleted(spark):
    schema = "node_id bigint, group_id bigint"
    source_df = make_df(spark, schema, (1, 1), (3, 1))
    merged_df = merge_with_soft_delete(
        make_df(spark, schema, (1, 1), (2, 1), (3, 3), (4, 3)), source_df
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 1, False, False),
        (2, 1, True, False),
        (3, 1, False, False),
        (4, 3, True, True),
    ]
    assert collect_sorted_rows(
        merge_with_soft_delete(merged_df, source_df)
    ) == collect_sorted_rows(merged_df)


def test_incremental_load_rebuilds_only_affected_groups(spark, assignees, loaded):
    load_inputs(spark, loaded)
    reparented = {3: {**TASK_HIERARCHY[3], "parent_id": 5}}
    updated_at_watermark = {1: {**TASK_HIERARCHY[1], "state": "1_done"}}
    replaced_root = {9: make_task(10, write_date=LATER_DATE)}
    current_df = make_tasks_df(
        spark,
        *{
            **TASK_HIERARCHY,
            **reparented,
            **updated_at_watermark,
            **replaced_root,
        }.values(),
    )

    report = load_warehouse(
        current_df, assignees, loaded, "incremental", now=SECOND_LOAD
    )
    store = Store(spark, loaded)
    assert collect_sorted_rows(
        store.read(GROUPS), "group_id", "node_count", "done_nodes", "created_at"
    ) == [
        (1, 1, 0, FIRST_LOAD),
        (2, 2, 1, SECOND_LOAD),
        (5, 4, 2, SECOND_LOAD),
        (10, 1, 0, SECOND_LOAD),
    ]
    assert collect_sorted_rows(store.read(EMBEDDING_INPUTS), "group_id") == [(1,)] * 3
    assert (report.watermark_before, report.watermark_after) == (WRITE_DATE, LATER_DATE)
    assert (
        report.groups_rebuilt,
        report.groups_removed,
        report.group_rows,
        report.node_rows,
    ) == (3, 1, 4, 8)
    assert store.notes["last_load"] == json.loads(report.to_json())

    rerun_report = load_warehouse(current_df, assignees, loaded, "incremental")
    assert (rerun_report.groups_rebuilt, rerun_report.groups_removed) == (0, 0)
    assert collect_sorted_rows(Store(spark, loaded).read(NODES)) == collect_sorted_rows(
        store.read(NODES)
    )
    assert [refresh_inputs(spark, loaded), refresh_inputs(spark, loaded)] == [3, 0]


def test_update_rewrites_only_affected_partitions_and_reads_avoid_shuffle(
    harsh_spark, root, monkeypatch
):
    def list_partition_dirs() -> list[set[str]]:
        table_dfs = map(Store(harsh_spark, root).read, (GROUPS, NODES, STRUCTURE))
        return [
            {path.rpartition("/")[0] for path in df.inputFiles()} for df in table_dfs
        ]

    monkeypatch.setattr(partitions, "IDS_PER_PARTITION", 4)
    rows = [make_task(n) for n in range(12)]
    load_warehouse(make_tasks_df(harsh_spark, *rows), make_links_df(harsh_spark), root)
    dirs_before = list_partition_dirs()
    rows[5] = make_task(5, 4)
    report = load_warehouse(
        make_tasks_df(harsh_spark, *rows),
        make_links_df(harsh_spark),
        root,
        "incremental",
    )
    assert (report.group_rows, report.node_rows) == (11, 12)
    assert [
        (len(old & new), len(new - old))
        for old, new in zip(dirs_before, list_partition_dirs())
    ] == [(2, 1)] * 3
    nodes_df = Store(harsh_spark, root).read(NODES)
    assert collect_sorted_rows(
        nodes_df.filter("node_id != group_id"), "node_id", "group_id"
    ) == [(5, 4)]
    assert nodes_df._jdf.queryExecution().sparkPlan().nodeName().startswith("Scan")


def test_group_table_scans_members_once(members):
    def count_scans(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()

    assert count_scans(group_table(members)) == count_scans(members)


def test_initial_incremental_load_builds_all_groups(spark, assignees, root):
    report = load_warehouse(
        make_tasks_df(spark, make_task(1, write_date=None)),
        assignees,
        root,
        "incremental",
    )
    assert report.watermark_before == report.watermark_after == datetime(1900, 1, 1)
    assert report.groups_rebuilt == 1
    with pytest.raises(ValueError, match="mode must be one of"):
        load_warehouse(make_tasks_df(spark), assignees, root, "partial")
