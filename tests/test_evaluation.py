"""Tests for benchmark metrics against hand-computed values, and for the lifecycle of stored runs."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from storymart.embeddings.encoders import HashingEncoder
from storymart.evaluation import metrics, runs
from storymart.evaluation.benchmark import run_benchmark
from storymart.sources.store import Store
from storymart.warehouse.loads import EMBEDDING_INPUT_SCHEMA
from tests.building import WRITE_DATE, make_df, make_lake_df, collect_sorted_rows

PROJECTS_AND_VECTORS = [
    (1, [1, 0]),
    (1, [1, 0]),
    (2, [1, 0]),
    (2, [0, 1]),
    (None, [0, 2]),
    (1, [0, 0]),
]


def make_trials_df(spark, run_id: int = 1, days_ago: int = 0):
    called_at = WRITE_DATE - timedelta(days_ago)
    common_fields = {
        "run_id": run_id,
        "model_id": "m",
        "embedding_text": "a b",
        "called_at": called_at,
        "latency_2_ms": 1 / 3,
    }
    rows = [
        {
            **common_fields,
            "group_id": n,
            "project_id": project_id,
            "vector_1": vector,
            "vector_2": vector,
            "latency_1_ms": n,
        }
        for n, (project_id, vector) in enumerate(PROJECTS_AND_VECTORS, 1)
    ]
    return make_lake_df(spark, "embedding_trial", *rows, *rows[:2])


@pytest.fixture
def inputs(spark):
    rows = [(n, "full", f"story {n}", n % 2) for n in (9, 3, 7, 5)]
    return make_df(
        spark,
        EMBEDDING_INPUT_SCHEMA,
        *rows,
        (1, "full", ""),
        (2, "solution", "other type"),
    )


def test_metrics_match_hand_computed_values(spark):
    measurements = metrics.measure_trials(make_trials_df(spark))
    neighbours = collect_sorted_rows(
        metrics.find_nearest_neighbours(measurements), "group_id", "neighbour_id"
    )
    assert neighbours == [(1, 2), (2, 1), (3, 1), (4, 5), (5, 4), (6, 1)]
    assert dict(
        collect_sorted_rows(
            metrics.compute_model_metrics(measurements), "metric_name", "metric_value"
        )
    ) == pytest.approx(
        {
            "avg_latency_ms": (3.5 + 1 / 3) / 2,
            "p95_latency_ms": (6 + 1 / 3) / 2,
            "avg_l2_norm": 1,
            "std_l2_norm": 0.57735027,
            "avg_self_consistency_cosine": 5 / 6,
            "min_self_consistency_cosine": 0,
            "avg_pairwise_cosine": 4 / 15,
            "std_pairwise_cosine": 0.44221664,
            "nn_project_hit_at_1": 0.75,
        }
    )


def test_recording_and_purging_runs_are_idempotent(spark, root):
    store = Store(spark, root)
    runs.record_runs(store, make_trials_df(spark, run_id=8, days_ago=15))
    runs.record_runs(
        store,
        make_trials_df(spark, run_id=8, days_ago=15).union(
            make_trials_df(spark, run_id=2)
        ),
    )
    assert collect_sorted_rows(runs.count_rows_by_run(Store(spark, root))) == [
        (2, 1, 6, 9),
        (8, 1, 6, 9),
    ]
    assert (
        collect_sorted_rows(
            store.read(runs.ITEMS).filter("ordinal = 1"), "string(latency_ms)"
        )
        == [("0.667",)] * 2
    )
    assert runs.next_run_id(store) == 9
    retained_files = store.read(runs.ITEMS, [2]).inputFiles()
    for _ in range(2):
        runs.purge_runs(store, runs.flag_expired_runs(store).filter("expired"))
        assert collect_sorted_rows(runs.count_rows_by_run(Store(spark, root))) == [
            (2, 1, 6, 9)
        ]
    assert store.read(runs.ITEMS).inputFiles() == retained_files


def test_benchmark_encodes_each_sampled_text_exactly_twice(spark, inputs, root):
    encoded_count = spark.sparkContext.accumulator(0)
    encoder = HashingEncoder(16)

    def counting_encoder(texts):
        encoded_count.add(len(texts))
        return encoder(texts)

    summary = run_benchmark(
        inputs, {"counted": counting_encoder}, root, sample_size=3, notes="it's a test"
    )
    assert collect_sorted_rows(
        summary, "run_id", "n_items", "embedding_dim", "consistency"
    ) == [(1, 3, 16, 1)]
    assert encoded_count.value == 6
    store = Store(spark, root)
    assert collect_sorted_rows(store.read(runs.ITEMS), "ordinal", "hu_group_id") == [
        (1, 3),
        (2, 5),
        (3, 7),
    ]
    assert collect_sorted_rows(store.read(runs.RUNS), "sample_size", "notes") == [
        (3, "it's a test")
    ]


def test_failed_benchmark_writes_no_output(inputs, root):
    with pytest.raises(ValueError, match="asked for 5, found 4"):
        run_benchmark(inputs, {"m": HashingEncoder()}, root, sample_size=5)
    with pytest.raises(PySparkException, match="did not answer"):
        run_benchmark(
            inputs,
            {"m": HashingEncoder(), "mute": lambda texts: [None]},
            root,
            sample_size=2,
        )
    assert not Path(root).exists()
