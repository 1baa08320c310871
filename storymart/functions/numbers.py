"""Checked decimal casts, stable score ordering and byte formatting, all independent of Spark's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from storymart.functions.sql import string_literal

# Scores equal to nine decimal places are ties, so floating-point summation order does not affect ranking.
SCORE_SCALE = 1e9

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
MAX_SIZE_IN_UNIT = 10 * 1024 - 1


def to_decimal_checked(value: str, decimal_type: str, label: str) -> Column:
    """Cast the SQL expression `value` to a decimal, rounding its shortest decimal form half away from zero.

    Nulls are preserved. NaN, infinity and overflow fail the job with an error message that includes `label`.
    """
    message = string_literal(f"{label} does not fit {decimal_type}: ")
    error_expr = f"raise_error(concat({message}, CAST({value} AS STRING)))"
    return expr(
        f"coalesce(try_cast({value} AS {decimal_type}), if(isnull({value}), NULL, {error_expr}))"
    )


def score_desc(score: str) -> Column:
    """Return a descending sort expression for `score`, rounded to nine decimal places."""
    return expr(f"rint({score} * {SCORE_SCALE}D)").desc()


def format_bytes(n_bytes: str) -> Column:
    """Format a byte count as an integer with a unit, such as '3799 kB'."""
    sizes = [
        f"({n_bytes} + {1024**power // 2}) DIV {1024**power}"
        for power in range(len(SIZE_UNITS))
    ]
    labels = [f"concat({size}, ' {unit}')" for size, unit in zip(sizes, SIZE_UNITS)]
    cases = " ".join(
        f"WHEN {size} <= {MAX_SIZE_IN_UNIT} THEN {label}"
        for size, label in zip(sizes, labels[:-1])
    )
    return expr(f"CASE {cases} ELSE {labels[-1]} END")
