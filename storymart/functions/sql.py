"""Helpers for writing column expressions as SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for `agg` and other methods with no `selectExpr` equivalent."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str | None) -> str:
    """Convert a Python string to an escaped SQL literal, or None to a typed NULL."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
