"""Replay existing tables through a streaming job, so historical and live data share the same code path."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storymart.runtime import run_concurrently, new_scratch_path
from storymart.sources.files import Folder

DEFAULT_NUM_BATCHES = 3


def backfill(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all rows of `tables` through the job launched by `start_query`, with one file stream per table.

    Rows are staged unchanged in `num_batches` batches of roughly equal size, in no particular order. After each
    batch is moved to the source directories, the job restarts from its checkpoint, processes the batch and
    stops, as it would under a scheduler.
    """
    spark = tables[0].sparkSession
    root = new_scratch_path(spark, "backfill")
    folder = Folder(spark, root)

    def stage_as_stream(table_idx: int, table: DataFrame) -> DataFrame:
        batched_df = table.selectExpr(
            "*", f"pmod(monotonically_increasing_id(), {num_batches}) AS delivery"
        )
        batched_df.write.partitionBy("delivery").parquet(f"{root}/waiting-{table_idx}")
        folder.make(f"arrived-{table_idx}")
        reader = spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{root}/arrived-{table_idx}")

    streams = run_concurrently(
        spark,
        *(
            partial(stage_as_stream, table_idx, table)
            for table_idx, table in enumerate(tables)
        ),
    )
    for batch_idx in range(num_batches):
        for table_idx in range(len(tables)):
            if (
                f"delivery={batch_idx}"
                in Folder(spark, f"{root}/waiting-{table_idx}").names()
            ):
                folder.move(
                    f"waiting-{table_idx}/delivery={batch_idx}",
                    f"arrived-{table_idx}/{batch_idx}",
                )
        start_query(*streams).awaitTermination()
