"""Tests for checkpoint directories, task serialization and concurrent execution."""

from __future__ import annotations

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from storymart.embeddings.encoders import HashingEncoder
from storymart.operators.arrays import compare_all
from storymart.runtime import run_concurrently, get_shared_folder


def make_mock_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_uses_configured_checkpoint_dir(in_use):
    session = make_mock_session("yarn", "hdfs:///shared/steps", in_use)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/steps"
    )


def test_reuses_existing_checkpoint_dir_under_configured_dir():
    session = make_mock_session(
        "yarn", "hdfs:///shared/steps/", "hdfs://main/shared/steps/1"
    )
    assert get_shared_folder(session) == "hdfs://main/shared/steps/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://main:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; encoder, _ = pickle.load(sys.stdin.buffer); print(encoder(['a']).shape)"
    payload = cloudpickle.dumps((HashingEncoder(4), compare_all))
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"(1, 4)", result.stderr


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
