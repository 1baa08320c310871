"""Streaming sinks that keep tables in a `Store` up to date."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store

Trigger = Mapping[str, object]

# Process all available data, then stop. For a long-running query, use e.g. {"processingTime": "1 minute"}.
AVAILABLE_NOW: Trigger = {"availableNow": True}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


def start_store_sink(
    stream_df: DataFrame,
    root: str,
    checkpoint_name: str,
    apply_batch: Callable[[Store, DataFrame], object],
    table_specs: Mapping[str, tuple[StructType | str, str]] | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store under `root` and publishes it atomically.

    The checkpoint is stored under `root` by `checkpoint_name`, so a restarted query resumes from it. A failure
    between publishing a batch and committing the checkpoint replays that batch, so `apply_batch` must write by
    key to be idempotent. `table_specs` maps table names to a schema and a partition expression; missing tables
    are created. The query runs in update mode, so aggregations emit only the rows that a batch changed.
    """
    spark = stream_df.sparkSession
    store = Store(spark, root)
    if missing_tables := [table for table in table_specs or () if table not in store]:
        for table in missing_tables:
            store.clear(table, *table_specs[table])
        store.publish()

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        batch_store = Store(spark, root)
        apply_batch(batch_store, batch_df)
        batch_store.publish()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/_progress/{checkpoint_name}"
    )
    return writer.trigger(**trigger).foreachBatch(publish_batch).start()


def start_aggregation(
    agg_df: DataFrame,
    root: str,
    table: str,
    key_cols: list[str],
    date_col: str,
    state_partitions: int | None,
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table` on `key_cols`, partitioned by week of `date_col`.

    `state_partitions` defaults to the session's shuffle partition count and cannot change after the first start.
    Each state partition writes a file per batch regardless of its size, and partitions are never coalesced.
    """

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(table, batch_df, key_cols)

    week_partition_sql = id_range_partition_sql(
        f"unix_date(to_date({date_col}))", n_ids=7
    )
    # A query copies the session config at startup, so override the setting only while it starts.
    conf = agg_df.sparkSession.conf
    with _query_start_lock:
        original_partitions = conf.get(SHUFFLE_PARTITIONS_KEY)
        conf.set(SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions)
        try:
            return start_store_sink(
                agg_df,
                root,
                table,
                upsert_batch,
                {table: (agg_df.schema, week_partition_sql)},
                trigger,
            )
        finally:
            conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
