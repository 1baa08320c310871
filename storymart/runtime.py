"""Spark helpers for materializing intermediate results, sizing broadcasts and running actions concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storymart.functions.sql import exprs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Inputs in this size range are worth a shuffle but may have fewer row groups than the cluster has cores.
REPARTITION_BYTES_RANGE = range(1 << 20, 1 << 30)
MAX_REPARTITION_TASKS = 64

UNKNOWN_SIZE = (1 << 63) - 1

# Tables are mostly text, which zstd compresses much better than Spark's default codec.
COMPRESSION = "zstd"

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storymart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named SQL aggregates on the next action, avoiding a second scan."""
    observation = Observation()
    metric_columns = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in metrics.items())
    )
    return df.observe(observation, *metric_columns), observation


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and truncate its lineage.

    A checkpoint (the default) is cheaper. A Parquet table (`as_table=True`) enables column pruning and gives the
    optimizer the actual size, whereas a checkpoint inherits the plan's size estimate, which every join multiplies.
    """
    spark = df.sparkSession
    if not as_table:
        get_shared_folder(spark)
        return df.checkpoint()
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, as_table: bool = False, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with its row count (`n_rows`) and the named SQL aggregates."""
    df, observation = observe_metrics(df, n_rows="count(*)", **metrics)
    return materialize(df, as_table), observation.get


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether `n_bytes` lies within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless a size is already configured.

    Spark's default is 64 MB. Several copies of a batch are held in memory, and idle workers retain their peak memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest table that `df` reads, based on Spark's file listing."""
    sizes = (
        size
        for node_name, size in _get_input_sizes(df)
        if node_name == "LogicalRelation"
    )
    return max((size for size in sizes if size < UNKNOWN_SIZE), default=0)


def has_modest_inputs(df: DataFrame) -> bool:
    """Return whether the total input of `df`, including checkpoints, is known to be too small to need many tasks."""
    return sum(size for _, size in _get_input_sizes(df)) < REPARTITION_BYTES_RANGE.stop


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan, in which case materializing it would not make rereads cheaper."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def _get_plan_leaves(df: DataFrame) -> list[Any]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_input_sizes(df: DataFrame) -> list[tuple[str, int]]:
    return [
        (leaf.nodeName(), int(leaf.stats().sizeInBytes()))
        for leaf in _get_plan_leaves(df)
    ]


def repartition_small_input(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Large inputs, and those with more files than half the task count, are already parallel enough and are left as is.
    """
    n_bytes = get_largest_input_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, MAX_REPARTITION_TASKS
    )
    if n_bytes not in REPARTITION_BYTES_RANGE:
        return df
    largest_input = _get_plan_leaves(df)[
        _get_input_sizes(df).index(("LogicalRelation", n_bytes))
    ]
    return (
        df
        if 2 * len(largest_input.relation().inputFiles()) > n_tasks
        else df.repartition(n_tasks, *partition_columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls. A balanced tree keeps planning cheap."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_local_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report or model weights, via Arrow so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
