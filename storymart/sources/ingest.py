"""Ingestion of ERP dumps into the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storymart.functions.sql import quoted
from storymart.runtime import run_concurrently
from storymart.sources.schemas import ERP_SCHEMAS
from storymart.sources.store import Store
from storymart.sources.tables import scan_tables


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, table: str, schema: str) -> DataFrame:
    """Validate `df` and select the declared columns in schema order. Mismatched types raise instead of being cast."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"In {table}, {'; '.join(mismatches)}")
    return df.selectExpr(*map(quoted, expected_types))


def ingest_dump(
    spark: SparkSession,
    dump_path: str,
    lake_path: str,
    schemas: Mapping[str, str] = ERP_SCHEMAS,
) -> dict[str, DataFrame]:
    """Overwrite the lake tables with all rows from the dump and return the stored tables.

    All schemas are validated before the first write, and the tables are published in one atomic commit.
    """
    tables = {
        name: enforce_schema(df, name, schemas[name])
        for name, df in scan_tables(spark, dump_path, schemas).items()
    }
    store = Store(spark, lake_path)
    stored_dfs = run_concurrently(
        spark, *(partial(store.replace, name, df) for name, df in tables.items())
    )
    store.publish()
    return dict(zip(tables, stored_dfs))
