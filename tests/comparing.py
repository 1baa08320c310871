"""Helpers for comparing a job's result with a DuckDB query over the same files."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from storymart.plans.definitions import build_definition_sql, get_omitted_columns
from storymart.sources.schemas import TABLE_SCHEMAS

# A standard deviation is the square root of a difference, so near 0 it has only half the usual precision.
TOLERANCES = {"std_pairwise_cosine": 1e-7, "metric_value": 1e-7}


def run_query(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against the lake tables in `data_dir` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows, ignoring order and comparing floats within a tolerance."""
    columns = sorted(expected.column_names)
    assert sorted(actual.column_names) == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            rounded_floats = [
                round(row[name], 6) for name in columns if isinstance(row[name], float)
            ]
            return (
                repr(
                    [row[name] for name in columns if not isinstance(row[name], float)]
                ),
                rounded_floats,
            )

        return sorted(table.to_pylist(), key=sort_key)

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        for name in columns:
            is_equal = actual_row[name] == expected_row[name]
            if isinstance(actual_row[name], float) and isinstance(
                expected_row[name], float
            ):
                is_equal = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=1e-10,
                    abs_tol=TOLERANCES.get(name, 1e-12),
                )
            assert (
                is_equal
            ), f"{name} is {actual_row[name]!r:.200}, not {expected_row[name]!r:.200}, in {expected_row!r:.400}"


def assert_matches_definition(result: pa.Table, name: str, data_dir: str) -> None:
    assert_same_rows(
        result.drop_columns(get_omitted_columns(name)),
        run_query(build_definition_sql(name), data_dir),
    )
