"""Job output storage: partitioned Parquet tables with atomic multi-table commits.

Every write is a standard partitioned Spark write to a new, numbered subdirectory. A small JSON manifest maps each
table's partitions to their current directories, and a job commits by publishing the next manifest. As a result,
failed jobs are invisible to readers, updates rewrite only the affected partitions, and reads are plain scans.
Files are never overwritten or deleted; `unused_folders` lists what a retention job can remove. Each store
supports one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType

from storymart.functions.sql import exprs
from storymart.operators.joins import IdSet, join_null_safe
from storymart.runtime import COMPRESSION, has_modest_inputs, materialize_with_metrics
from storymart.sources.files import Folder

# Streams commit once per micro-batch, so manifests are sharded into subdirectories to keep file listing fast.
LISTINGS_PER_SHELF = 500

UNPARTITIONED = "0"

# A task writes one file per output partition it has rows for. Above this many partitions, repartition first.
MAX_FILES_PER_TASK = 32

# An update also compacts the affected partitions once their average file count exceeds this threshold.
MOST_FILES_PER_PARTITION = 256


class Store:
    """The latest committed snapshot of the tables under `root`, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._data = f"{self.root}/data"
        self._listings = f"{self.root}/_published"
        manifest = self._latest_listing()
        self._version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        # Seed write ids from the clock to avoid collisions with directories left by failed jobs.
        self._write_numbers = itertools.count(
            max(time.time_ns(), manifest.get("next_write", 0))
        )

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def partitioning(self, table: str) -> str:
        """Return the SQL expression that computes a row's integer partition id."""
        return self._entry(table)["partitioning"]

    def n_partitions(self, table: str) -> int:
        """Return the table's current partition count."""
        return len(self._entry(table)["folders"])

    def partitions_of(self, table: str, rows: DataFrame) -> list[int]:
        """Return the distinct partition ids of `rows`. Only the table's partitioning columns are required."""
        return [
            partition_id
            for (partition_id,) in rows.selectExpr(self.partitioning(table))
            .distinct()
            .collect()
        ]

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self._entry(table)["folders"]
        partition_ids = folders if partitions is None else map(str, partitions)
        return self._scan(
            table,
            [
                folder
                for partition_id in partition_ids
                for folder in folders.get(partition_id, ())
            ],
        )

    def read_near(self, table: str, rows: DataFrame) -> DataFrame:
        """Read the partitions that can contain the keys of `rows`. The others are pruned before file listing."""
        return self.read(
            table,
            (
                self.partitions_of(table, rows)
                if len(self._entry(table)["folders"]) > 1
                else None
            ),
        )

    def clear(
        self, table: str, schema: StructType | str, partitioning: str = UNPARTITIONED
    ) -> None:
        """Truncate the table, creating it if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "partitioning": partitioning,
            "folders": {},
        }

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partitioning: str = UNPARTITIONED,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame backed by the written files.

        `n_partitions` is the estimated number of output partitions. If it is small, the shuffle is skipped.
        """
        new_folders = self._write(table, rows, partitioning, n_partitions)
        self.clear(table, rows.schema, partitioning)
        return self._enlist(table, new_folders)

    def append(
        self,
        table: str,
        rows: DataFrame,
        replacing: Iterable[int] = (),
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Append `rows`, which must match the table's schema, dropping existing data in the `replacing` partitions.

        See `replace` for `n_partitions`.
        """
        if table not in self:
            self.clear(table, rows.schema)
        expected_schema = StructType.fromJson(
            self._tables[table]["schema"]
        ).simpleString()
        if expected_schema != rows.schema.simpleString():
            raise ValueError(
                f"Table '{table}' has {expected_schema}, not {rows.schema.simpleString()}"
            )
        new_folders = self._write(table, rows, self.partitioning(table), n_partitions)
        for partition_id in replacing:
            self._tables[table]["folders"].pop(str(partition_id), None)
        return self._enlist(table, new_folders)

    def update(
        self,
        table: str,
        keys: DataFrame,
        rows: DataFrame | None = None,
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Delete the rows that match `keys` using null-safe equality, then insert `rows` if given.

        Only the partitions containing the keys are rewritten; pass `partitions` to skip looking them up. `keys` is
        evaluated more than once and must contain the key of every row in `rows`. Retained rows are already
        partitioned, so they are rewritten without repartitioning unless compaction is needed.
        """
        partitions = (
            self.partitions_of(table, keys) if partitions is None else partitions
        )
        if not partitions:
            return
        target_df = self.read(table, partitions)
        n_files = len(target_df.inputFiles())
        key, *other_keys = keys.columns
        if (
            n_files
            and not other_keys
            and all(
                isinstance(df.schema[key].dataType, IntegralType)
                for df in (keys, target_df)
            )
        ):
            target_df = IdSet.of(keys, key).drop(target_df, key)
        else:
            target_df = join_null_safe(target_df, keys, keys.columns, "left_anti")
        needs_compaction = n_files > MOST_FILES_PER_PARTITION * len(partitions)
        if rows is not None:
            inserts_df = (
                rows
                if needs_compaction
                else _repartition_for_write(
                    rows, self.partitioning(table), len(partitions)
                )
            )
            target_df = target_df.unionByName(inserts_df)
        self.append(
            table,
            target_df,
            replacing=partitions,
            n_partitions=None if needs_compaction else 1,
        )

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Materialize `rows`, upsert them on the `key` columns and return them."""
        rows, metrics = materialize_with_metrics(
            rows, partitions=f"collect_set({self.partitioning(table)})"
        )
        self.update(table, rows.select(*key), rows, metrics["partitions"])
        return rows

    def synchronize(self, table: str, rows: DataFrame) -> None:
        """Sync the table to `rows`, rewriting only the partitions whose checksums differ. Evaluates `rows` twice."""
        partition_expr = expr(self.partitioning(table))
        old_hashes, new_hashes = (
            df.select(
                partition_expr.alias("number"),
                expr(f"{sign}CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20))"),
            )
            for df, sign in ((self.read(table), "-"), (rows, "+"))
        )
        checksum_diffs = (
            old_hashes.union(new_hashes)
            .toDF("number", "digest")
            .groupBy("number")
            .agg(*exprs("sum(digest) AS balance"))
        )
        if changed := [
            row.number for row in checksum_diffs.filter("balance != 0").collect()
        ]:
            self.append(
                table,
                rows.filter(partition_expr.isin(changed)),
                replacing=changed,
                n_partitions=len(changed),
            )

    def publish(self) -> None:
        """Atomically commit all writes and `notes`. Fails if another writer has committed in the meantime."""
        manifest = {
            "version": self._version + 1,
            "next_write": next(self._write_numbers),
            "tables": self._tables,
            "notes": self.notes,
        }
        shard = Folder(
            self.spark,
            f"{self._listings}/{manifest['version'] // LISTINGS_PER_SHELF:08}",
        )
        shard.create_text(f"{manifest['version']:012}.json", json.dumps(manifest))
        self._version += 1

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories: replaced partitions and orphaned output from failed jobs."""
        referenced = {
            folder
            for entry in self._tables.values()
            for folders in entry["folders"].values()
            for folder in folders
        }
        referenced_parents = {
            folder.rsplit("/", depth)[0] for folder in referenced for depth in (1, 2)
        }

        def find_unreferenced(prefix: str) -> Iterator[str]:
            for name in Folder(self.spark, f"{self._data}/{prefix}").names():
                if prefix + name in referenced_parents:
                    yield from find_unreferenced(f"{prefix}{name}/")
                elif "=" in name and prefix + name not in referenced:
                    yield f"{self._data}/{prefix}{name}"

        return list(find_unreferenced(""))

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"{self.root} holds no table '{table}'")
        return self._tables[table]

    def _latest_listing(self) -> dict:
        for shard_name in reversed(Folder(self.spark, self._listings).names()):
            shard = Folder(self.spark, f"{self._listings}/{shard_name}")
            if manifest_names := [
                name for name in shard.names() if name.endswith(".json")
            ]:
                return json.loads(shard.read_text(manifest_names[-1]))
        return {}

    def _write(
        self, table: str, rows: DataFrame, partitioning: str, n_partitions: int | None
    ) -> dict[str, str]:
        """Write `rows` and return a mapping from each written partition id to its new directory."""
        folder = f"_table={table}/_write={next(self._write_numbers)}"
        if partitioning == UNPARTITIONED:
            rows.write.parquet(f"{self._data}/{folder}", compression=COMPRESSION)
            return {UNPARTITIONED: folder}
        partitioned_df = _repartition_for_write(
            rows, partitioning, n_partitions
        ).withColumn("_part", expr(partitioning))
        partitioned_df.write.partitionBy("_part").parquet(
            f"{self._data}/{folder}", compression=COMPRESSION
        )
        names = Folder(self.spark, f"{self._data}/{folder}").names()
        return {
            name.removeprefix("_part="): f"{folder}/{name}"
            for name in names
            if name.startswith("_part=")
        }

    def _enlist(self, table: str, new_folders: dict[str, str]) -> DataFrame:
        for partition_id, folder in new_folders.items():
            self._tables[table]["folders"].setdefault(partition_id, []).append(folder)
        return self._scan(table, new_folders.values())

    def _scan(self, table: str, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders))


def _repartition_for_write(
    rows: DataFrame, partitioning: str, n_partitions: int | None
) -> DataFrame:
    """Repartition `rows` by output partition if writing them directly could create too many small files."""
    has_few_partitions = (
        partitioning == UNPARTITIONED
        or n_partitions is not None
        and n_partitions <= MAX_FILES_PER_TASK
    )
    if has_few_partitions or has_modest_inputs(rows):
        return rows
    # Rebalancing yields a few files per partition instead of one per task, and splits skewed partitions across tasks.
    return (
        rows.withColumn("_part", expr(partitioning))
        .hint("rebalance", "_part")
        .drop("_part")
    )
