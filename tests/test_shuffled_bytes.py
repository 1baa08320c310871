"""Tests that changing some rows does not shuffle the text of unchanged rows. Text values are synthetic hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from storymart.operators.joins import IdSet
from storymart.runtime import (
    get_largest_input_bytes,
    materialize,
    repartition_small_input,
)
from storymart.sources import store as store_module
from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store
from storymart.warehouse.changes import apply_changes
from tests.building import make_df, collect_sorted_rows

N_ROWS = 20_000
TEXT = "sha2(string(id), 512) AS text"
TEXT_BYTES = 128


def create_low_broadcast_threshold_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    return session


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def test_id_set_is_exact_for_boundary_values_and_null(any_spark):
    members = [None, -(2**63), -65, -1, 63, 63, 2**62, 2**63 - 1]
    non_members = [-64, -2, 0, 1, 64, 127, 2**63 - 2]
    ids = IdSet.of(make_df(any_spark, "id bigint", *zip(members)), "id")
    df = make_df(any_spark, "k bigint", *zip(members + non_members))
    assert collect_sorted_rows(ids.keep(df, "k")) == list(zip(members))
    assert collect_sorted_rows(ids.drop(df, "k")) == list(zip(non_members))


def test_bulk_update_does_not_shuffle_unchanged_rows(spark, root, monkeypatch):
    monkeypatch.setattr(store_module, "has_modest_inputs", lambda _: False)
    store = Store(create_low_broadcast_threshold_session(spark), root)
    store.replace(
        "t",
        store.spark.range(N_ROWS).selectExpr("id", TEXT),
        id_range_partition_sql("id", n_ids=5000),
    )
    keys = store.spark.range(0, N_ROWS, 4)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: store.update("t", keys, keys.selectExpr("id", "'new' AS text"))
    )
    assert collect_sorted_rows(store.read("t"), "id", "text = 'new'") == [
        (n, n % 4 == 0) for n in range(N_ROWS)
    ]
    assert shuffle_bytes < N_ROWS * TEXT_BYTES / 20


def test_applying_many_changes_does_not_shuffle_unchanged_tasks(spark):
    session = create_low_broadcast_threshold_session(spark)
    tasks = session.range(N_ROWS).selectExpr("id", TEXT)
    changes = session.range(0, N_ROWS, 10).selectExpr(
        "id", "'' AS text", "id AS change_id", "'delete' AS change_kind"
    )
    remaining_ids = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: remaining_ids.extend(
            apply_changes(tasks, changes).toArrow()["id"].to_pylist()
        ),
    )
    assert sorted(remaining_ids) == [n for n in range(N_ROWS) if n % 10]
    assert shuffle_bytes < N_ROWS * TEXT_BYTES / 20


def test_upsert_compacts_partition_exceeding_file_limit(spark, root, monkeypatch):
    monkeypatch.setattr(store_module, "has_modest_inputs", lambda _: False)
    monkeypatch.setattr(store_module, "MOST_FILES_PER_PARTITION", 3)
    store = Store(spark, root)
    assert (
        len(
            store.replace(
                "t",
                spark.range(0, 40, 1, 4),
                id_range_partition_sql("id"),
                n_partitions=1,
            ).inputFiles()
        )
        == 4
    )
    store.upsert("t", spark.range(39, 41), ["id"])
    assert (store.read("t").count(), len(store.read("t").inputFiles())) == (41, 1)


def test_repartitions_only_tables_with_few_files(spark, root):
    df = spark.range(0, N_ROWS, 1, spark.sparkContext.defaultParallelism).selectExpr(
        "id", TEXT
    )
    store = Store(spark, root)
    multi_file_df = store.replace("many", df)
    single_file_df = store.replace("one", df.coalesce(1))
    assert (
        repartition_small_input(multi_file_df) is multi_file_df
        and repartition_small_input(single_file_df) is not single_file_df
    )


def test_text_is_compressed_when_stored_rewritten_or_materialized(spark, root):
    df = spark.range(N_ROWS).selectExpr("id", TEXT)
    store = Store(spark, root)
    written_tables = [
        store.replace("whole", df),
        store.replace("t", df, id_range_partition_sql("id")),
        materialize(df, as_table=True),
    ]
    store.upsert("t", df.filter("id = 0"), ["id"])
    for table in (*written_tables, store.read("t")):
        assert (
            table.count() == N_ROWS
            and 0 < get_largest_input_bytes(table) < 0.7 * N_ROWS * TEXT_BYTES
        )
