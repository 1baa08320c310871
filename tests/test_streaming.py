"""Tests for out-of-order events, duplicates and crash recovery in the streaming jobs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from storymart.embeddings.inputs import load_inputs
from storymart.sources.schemas import LAKE_SCHEMAS
from storymart.sources.store import Store
from storymart.streaming import monitors, search
from storymart.streaming.tasks import (
    read_current_tasks,
    seed_tasks,
    start_task_upserts,
    start_warehouse_refresh,
)
from storymart.warehouse.loads import EMBEDDING_INPUTS, GROUPS, NODES, load_warehouse
from storymart.warehouse.structure import build_group_members
from storymart.warehouse.tables import group_table, node_table
from tests.building import (
    CREATE_DATE,
    WRITE_DATE,
    make_lake_df,
    make_links_df,
    collect_sorted_rows,
    make_task,
    make_tasks_df,
)


class StreamInputDirectory:
    """Input directory for a streaming file source."""

    def __init__(self, spark, parent_dir, table: str):
        self.spark = spark
        self.table = table
        self.folder = parent_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(LAKE_SCHEMAS[table]).parquet(
            str(self.folder)
        )

    def deliver(self, *rows: dict) -> None:
        make_lake_df(self.spark, self.table, *rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.folder))


@pytest.fixture
def changes(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "project_task_change")


def upsert(change_id: int, row: dict) -> dict:
    return {
        **row,
        "change_id": change_id,
        "change_kind": "upsert",
        "received_at": WRITE_DATE,
    }


def make_delete_event(change_id: int, task_id: int) -> dict:
    return {
        "id": task_id,
        "change_id": change_id,
        "change_kind": "delete",
        "received_at": WRITE_DATE,
    }


def test_stale_upsert_does_not_restore_deleted_task(spark, changes, root):
    seed_tasks(make_tasks_df(spark, make_task(1), make_task(2), make_task(3)), root)
    deletes = [
        make_delete_event(5, 1),
        make_delete_event(6, 2),
        make_delete_event(7, 9),
    ]
    for batch in (
        deletes,
        [upsert(4, make_task(1)), upsert(8, make_task(2)), upsert(3, make_task(9))],
    ):
        changes.deliver(*batch)
        start_task_upserts(changes.stream, root).awaitTermination()
    assert collect_sorted_rows(
        read_current_tasks(Store(spark, root)), "id", "last_change_id"
    ) == [(2, 8), (3, None)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_changes_are_counted_exactly_once_after_crash(
    spark, changes, root, monkeypatch, after_publishing
):
    changes.deliver(upsert(1, make_task(1)))
    monitors.start_write_activity(changes.stream, root).awaitTermination()
    original_publish = Store.publish

    def failing_publish(store):
        if after_publishing:
            original_publish(store)
        raise RuntimeError("power cut")

    changes.deliver(
        upsert(1, make_task(1)),
        upsert(2, make_task(1, state="1_done")),
        upsert(3, make_task(1, write_date=CREATE_DATE)),
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Store, "publish", failing_publish)
        monitors.start_write_activity(changes.stream, root).awaitTermination()
    monitors.start_write_activity(changes.stream, root).awaitTermination()
    counts_df = Store(spark, root).read(monitors.WRITE_ACTIVITY)
    assert collect_sorted_rows(
        counts_df, "write_day", "n_changes", "n_done", "n_late"
    ) == [
        (CREATE_DATE.date(), 1, 0, 1),
        (WRITE_DATE.date(), 2, 1, 0),
    ]


def test_warehouse_matches_full_rebuild_after_each_batch(spark, changes, root):
    unchanged_tasks = [make_task(1, None, "Feature: a"), make_task(2, 1)]
    orphaned_tasks = [make_task(10, 99), make_task(11, 10)]
    cycle_tasks = [make_task(20, 21), make_task(21, 20), make_task(22, 21)]
    chain_tasks = [make_task(30), make_task(31, 30), make_task(32, 31)]
    snapshot_df = make_tasks_df(
        spark,
        *unchanged_tasks,
        *orphaned_tasks,
        *cycle_tasks,
        *chain_tasks,
        make_task(40),
    )
    assignees_df = make_links_df(spark, (11, 5), (22, 6))
    load_warehouse(snapshot_df, assignees_df, root, now=CREATE_DATE)
    load_inputs(spark, root)
    seed_tasks(snapshot_df, root)

    parent_and_cycle_changes = [
        upsert(1, make_task(99, 40, "Scenario: b")),
        upsert(2, make_task(20)),
        upsert(9, make_task(30, 32)),
    ]
    removals_and_stale_changes = [
        make_delete_event(4, 99),
        upsert(3, make_task(30)),
        upsert(5, make_task(21, 20, create_date=None)),
    ]
    for batch in (parent_and_cycle_changes, removals_and_stale_changes):
        changes.deliver(*batch)
        start_warehouse_refresh(changes.stream, assignees_df, root).awaitTermination()
        store = Store(spark, root)
        members_df = build_group_members(read_current_tasks(store), assignees_df)
        for table, build_table in ((GROUPS, group_table), (NODES, node_table)):
            non_audit_columns = "* EXCEPT (created_at, updated_at)"
            assert collect_sorted_rows(
                store.read(table), non_audit_columns
            ) == collect_sorted_rows(build_table(members_df), non_audit_columns)
    assert collect_sorted_rows(
        store.read(GROUPS).filter(f"created_at = TIMESTAMP_NTZ '{CREATE_DATE}'"),
        "group_id",
    ) == [(1,)]
    assert collect_sorted_rows(store.read(EMBEDDING_INPUTS), "group_id") == [(1,)] * 3


def test_search_outcomes_handle_early_and_late_feedback(spark, tmp_path, root):
    search_log = StreamInputDirectory(spark, tmp_path, "search_log")
    feedback = StreamInputDirectory(spark, tmp_path, "search_feedback")

    def make_event(kind: str, rank_no: int, offset_hours: float) -> dict:
        return {
            "search_id": 1,
            "event_kind": kind,
            "rank_no": rank_no,
            "event_at": WRITE_DATE + timedelta(hours=offset_hours),
        }

    def run_and_collect_outcomes() -> list[tuple]:
        search.start_search_outcomes(
            search_log.stream, feedback.stream, root
        ).awaitTermination()
        return collect_sorted_rows(
            search.read_search_outcomes(Store(spark, root)),
            "n_clicked",
            "n_useful",
            "first_useful_rank",
        )

    search_row = {
        "search_id": 1,
        "searched_at": WRITE_DATE,
        "suggestions": [{}, {}, {}],
    }
    feedback.deliver(
        make_event("useful", 3, 0),
        make_event("click", 4, 1),
        make_event("click", 1, -1),
    )
    assert run_and_collect_outcomes() == []
    search_log.deliver(search_row)
    assert run_and_collect_outcomes() == [(0, 1, 3)]
    search_log.deliver(search_row)
    feedback.deliver(
        make_event("useful", 3, 2),
        make_event("useful", 2, 24),
        make_event("useful", 1, 24.01),
        make_event("click", 1, 1),
    )
    assert run_and_collect_outcomes() == [(1, 2, 2)]
    assert Store(spark, root).read(search.EARLY_EVENTS).isEmpty()
