"""Tests for row positions, percentiles and broadcast join selection."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc

from storymart.operators.joins import prepare_lookup_table
from storymart.operators.ranking import (
    get_percentile_rows,
    get_top_k_per_group,
    get_top_n,
    with_group_position,
    with_running_total,
)
from tests.building import make_df, collect_sorted_rows


@pytest.fixture
def sliced_spark(spark):
    """Return a session with AQE coalescing disabled, so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_group_positions_continue_across_partitions(sliced_spark):
    df = sliced_spark.range(900).selectExpr("if(id < 600, NULL, id % 2) AS g", "id")
    ranked_df = with_group_position(df, ["g"], [desc("id")])
    ids_by_group = {
        None: range(599, -1, -1),
        0: range(898, 599, -2),
        1: range(899, 599, -2),
    }
    expected = sorted(
        (n, group, position, len(ids))
        for group, ids in ids_by_group.items()
        for position, n in enumerate(ids, 1)
    )
    assert (
        collect_sorted_rows(ranked_df, "id", "g", "position", "group_size") == expected
    )


def test_running_totals_continue_across_partitions(sliced_spark):
    totals = with_running_total(
        sliced_spark.range(500).selectExpr("id > 0 AS g", "id"), ["g"], ["id"], "2 * id"
    )
    assert collect_sorted_rows(totals, "id", "running_total") == [
        (n, n * (n + 1)) for n in range(500)
    ]


def test_percentile_uses_nearest_rank(sliced_spark):
    rows = [(n, float(x), x) for n in (1, 10, 20, 21, 100) for x in range(1, n + 1)]
    rows += [(0, 5.0, x) for x in range(300)] + [(10, None, 99), (-1, None, 1)]
    percentiles = get_percentile_rows(
        make_df(sliced_spark, "n int, x double, id int", *rows), ["n"], "x", "id", 95
    )
    assert collect_sorted_rows(percentiles, "n", "x") == [
        (0, 5),
        (1, 1),
        (10, 10),
        (20, 19),
        (21, 20),
        (100, 95),
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = get_top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    )
    assert "3, Partial" in top_k_df._jdf.queryExecution().executedPlan().toString()


def test_limits_must_be_positive(spark):
    with pytest.raises(ValueError, match="limit must be at least 1"):
        get_top_n(spark.range(3), ["id"], 0)


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("2MB", True), ("500k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, threshold, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df, stats = prepare_lookup_table(
        session.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    )
    assert stats["n_rows"] == 100
    assert (
        "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
