"""Helpers for building small test DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storymart.runtime import create_local_df
from storymart.sources.schemas import LAKE_SCHEMAS

CREATE_DATE = datetime(2024, 10, 2)
WRITE_DATE = datetime(2025, 1, 1)
LATER_DATE = datetime(2025, 2, 1)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_lake_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return create_local_df(spark, list(rows), LAKE_SCHEMAS[table_name])


def make_task(
    task_id: int,
    parent_id: int | None = None,
    description: str | None = None,
    **overrides,
) -> dict:
    dates = {"create_date": CREATE_DATE, "write_date": WRITE_DATE}
    return {
        "id": task_id,
        "parent_id": parent_id,
        "description": description,
        **dates,
        **overrides,
    }


def make_tasks_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_lake_df(spark, "project_task", *rows)


def make_links_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, LAKE_SCHEMAS["project_task_user_rel"], *rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
