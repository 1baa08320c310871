"""Shared fixtures for Spark sessions and data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storymart.session import build_session

pytest.register_assert_rewrite("tests.comparing", "tests.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, so use only the C1 JIT compiler, which warms up faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("storymart-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled to mimic large tables, plus other non-default settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(params=["spark", "harsh_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def root(tmp_path) -> str:
    """Return an output directory path that needs escaping in a URI."""
    return str(tmp_path / "out put")
