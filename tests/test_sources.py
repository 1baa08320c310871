"""Tests for table publishing, exports, dump ingestion and ERP database reads."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from storymart.inspection import duplicates
from storymart.inspection.texts import profile_text
from storymart.sources import exports
from storymart.sources import store as store_module
from storymart.sources.ingest import SchemaMismatch, ingest_dump
from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store
from storymart.sources.tables import Lake
from tests.building import make_df, make_links_df, collect_sorted_rows, make_tasks_df

KEY_VALUE_SCHEMA = "k int, v string"


def make_failing_df(spark):
    return spark.range(1).selectExpr("int(id) AS k", "string(raise_error('boom')) AS v")


def test_writes_are_visible_only_after_publish(spark, root):
    store = Store(spark, root)
    store.replace("t", make_df(spark, KEY_VALUE_SCHEMA, (1, "a")))
    assert "t" not in Store(spark, root)
    store.publish()
    store.replace("t", make_df(spark, KEY_VALUE_SCHEMA, (2, "b")))
    assert collect_sorted_rows(Store(spark, root).read("t")) == [(1, "a")]
    assert len(Store(spark, root).unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, root):
    store = Store(spark, root)
    store.replace("t", make_df(spark, KEY_VALUE_SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="boom"):
        store.replace("t", make_failing_df(spark))
    store.publish()
    assert collect_sorted_rows(Store(spark, root).read("t")) == [(1, "a")]


@pytest.mark.parametrize("is_modest", [True, False])
def test_last_write_wins_and_rewrites_only_affected_partitions(
    spark, root, monkeypatch, is_modest
):
    monkeypatch.setattr(store_module, "has_modest_inputs", lambda _: is_modest)
    monkeypatch.setattr(store_module, "LISTINGS_PER_SHELF", 2)
    store = Store(spark, root)
    old_df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        (None, "old"),
        (1, "old"),
        (2, "old"),
        (30, "old"),
        (40, "old"),
    )
    store.replace("t", old_df, id_range_partition_sql("k", n_ids=10))
    unchanged_files = store.read("t", [3]).inputFiles()
    store.upsert(
        "t", make_df(spark, KEY_VALUE_SCHEMA, (None, "new"), (1, "new")), ["k"]
    )
    store.update("t", make_df(spark, "k int", (1,), (2,), (40,)))
    store.append("t", make_df(spark, KEY_VALUE_SCHEMA, (2, "back")))
    for _ in range(3):
        store.publish()
        store = Store(spark, root)
        assert collect_sorted_rows(store.read("t")) == [
            (None, "new"),
            (2, "back"),
            (30, "old"),
        ]
    assert len(store.unused_folders()) == 3

    store.synchronize("t", make_df(spark, KEY_VALUE_SCHEMA, (30, "old"), (50, "added")))
    assert collect_sorted_rows(store.read("t")) == [(30, "old"), (50, "added")]
    assert (
        store.read_near("t", make_df(spark, "k int", (31,))).inputFiles()
        == unchanged_files
    )


def test_rejects_concurrent_writer_and_schema_mismatch(spark, root):
    first_writer = Store(spark, root)
    second_writer = Store(spark, root)
    first_writer.clear("t", KEY_VALUE_SCHEMA)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    with pytest.raises(ValueError, match="k:int"):
        first_writer.append("t", make_df(spark, "k bigint, v string"))


def test_csv_round_trips_edge_case_text(harsh_spark, root):
    texts = [
        " a ",
        " ",
        'say "hi"',
        "a,b",
        "\r",
        "a\r\nb\r",
        "\n",
        "\\",
        '\\"',
        "#x",
        "ñ🙂",
        "\t",
        '\0"\0',
    ]
    texts += ["x" * 300_000, None]
    schema = "id bigint, text string, at timestamp_ntz, ids array<bigint>, x double"
    rows = [
        (2**62 + n, text, datetime(2025, 3, 30, 2, 30, 0, 1), [1, None], 0.1 + 0.2)
        for n, text in enumerate(texts)
    ]
    df = make_df(harsh_spark, schema, *rows).repartition(2)
    output_dir = exports.write_csv(df, root)
    assert collect_sorted_rows(exports.read_csv(harsh_spark, root, df.schema)) == rows

    csv.field_size_limit(1 << 20)
    stdlib_rows = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += csv.DictReader(file)
    assert [row["text"] for row in sorted(stdlib_rows, key=lambda row: row["id"])] == [
        text or "" for text in texts
    ]
    assert {(row["at"], row["ids"]) for row in stdlib_rows} == {
        ("2025-03-30T02:30:00.000001", "[1,null]")
    }


def test_json_preserves_nulls_and_numeric_precision(harsh_spark, root):
    row = (2**63 - 1, None, [], Decimal("9999999999.99"), datetime(2025, 3, 30, 2, 30))
    df = make_df(
        harsh_spark,
        "id bigint, note string, ids array<bigint>, hours decimal(12,2), at timestamp_ntz",
        row,
    )
    (path,) = Path(exports.write_json(df, root)).glob("*.json")
    assert list(json.loads(path.read_text(), parse_float=Decimal).values()) == [
        *row[:4],
        "2025-03-30T02:30:00.000000",
    ]
    assert collect_sorted_rows(exports.read_json(harsh_spark, root, df.schema)) == [row]


def test_export_replaces_previous_output_only_on_success(spark, root):
    old_df = make_df(spark, KEY_VALUE_SCHEMA, (1, "old"))
    new_df = make_df(spark, KEY_VALUE_SCHEMA, (2, "new"))
    exports.write_csv(old_df, root)
    with pytest.raises(Exception, match="boom"):
        exports.write_csv(make_failing_df(spark), root)
    assert collect_sorted_rows(exports.read_csv(spark, root, old_df.schema)) == [
        (1, "old")
    ]
    exports.write_csv(new_df, root)
    assert collect_sorted_rows(exports.read_csv(spark, root, old_df.schema)) == [
        (2, "new")
    ]


def test_ingest_dump_validates_all_tables_before_writing(spark, tmp_path, root):
    make_df(spark, KEY_VALUE_SCHEMA, (1, None), (1, None)).write.parquet(
        f"{tmp_path}/good.parquet"
    )
    make_df(spark, "k bigint").write.parquet(f"{tmp_path}/bad.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="k should be int but is bigint; v should be string but is missing",
    ):
        ingest_dump(
            spark,
            str(tmp_path),
            root,
            {"good": KEY_VALUE_SCHEMA, "bad": KEY_VALUE_SCHEMA},
        )
    with pytest.raises(AnalysisException, match="absent.parquet"):
        ingest_dump(
            spark,
            str(tmp_path),
            root,
            {"good": KEY_VALUE_SCHEMA, "absent": KEY_VALUE_SCHEMA},
        )
    assert not Path(root).exists()
    for _ in range(2):
        ingest_dump(spark, str(tmp_path), root, {"good": KEY_VALUE_SCHEMA})
    assert {
        name: collect_sorted_rows(df) for name, df in Lake(spark, root).items()
    } == {"good": [(1, None), (1, None)]}
