"""Readers that look up tables by name in a directory or the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storymart.functions.sql import quoted
from storymart.runtime import run_concurrently
from storymart.sources.files import Folder
from storymart.sources.schemas import TABLE_SCHEMAS
from storymart.sources.store import Store

SUFFIX = ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the lake table `<folder>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}{SUFFIX}")


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, inferring the schema from its files."""
    return spark.read.parquet(f"{folder}/{name}{SUFFIX}")


def scan_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Run `scan_table` concurrently for several tables."""
    scans = {name: partial(scan_table, spark, folder, name) for name in names}
    return dict(zip(scans, run_concurrently(spark, *scans.values())))


def read_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a catalog database's non-temporary tables keyed by name, as the reports expect."""
    table_names = (
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )
    return {name: spark.table(f"{database}.{quoted(name)}") for name in table_names}


class Lake(Mapping[str, DataFrame]):
    """A lazily loaded mapping of all tables in a directory, both plain Parquet and those published by a `Store`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        parquet_tables = [
            name.removesuffix(SUFFIX)
            for name in Folder(spark, folder).names()
            if name.endswith(SUFFIX)
        ]
        self._names = sorted({*parquet_tables, *self._store})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(f"{self._store.root} holds no table '{name}'")
        return (
            self._store.read(name)
            if name in self._store
            else scan_table(self._store.spark, self._store.root, name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
