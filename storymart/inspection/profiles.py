"""Null, value and date distribution profiles. Each report scans its table once, regardless of column count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    create_map,
    desc,
    desc_nulls_first,
    explode,
    expr,
    isnull,
    lit,
)

from storymart.functions.sql import exprs, quoted, string_literal
from storymart.functions.times import period_start
from storymart.operators.ranking import require_positive, get_top_k_per_group, get_top_n
from storymart.runtime import union_all

DATE_UNITS = ("day", "week", "month", "quarter", "year")

# A frequent-items sketch tracking SKETCH_SIZE_FACTOR / min_share values is accurate to within min_share / 10.
SKETCH_SIZE_FACTOR = 50


def profile_nulls(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return the exact null count and fraction of columns whose fraction is at least `threshold`, highest first."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must lie between 0 and 1, got {threshold}")
    columns = df.columns
    non_null_counts_sql = ", ".join(
        f"{string_literal(name)}, count({quoted(name)})" for name in columns
    )
    null_stats = (
        df.selectExpr("count(*) AS n_total", f"map({non_null_counts_sql}) AS filled")
        .selectExpr("explode(filled) AS (column_name, n_filled)", "n_total")
        .selectExpr("column_name", "n_total - n_filled AS n_null", "n_total")
        .selectExpr("*", "try_divide(n_null, n_total) AS null_frac")
        .filter(f"null_frac >= {float(threshold)}D")
    )
    return get_top_n(null_stats, [desc("null_frac"), "column_name"], len(columns))


def profile_columns(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """For each column, return a 'summary' row of exact counts, then 'top' rows for its most frequent values.

    Values are cast to string. `pct` is a value's percentage of all rows, including nulls.
    """
    string_casts = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (column_no, value_text)")
        .groupBy("column_no", "value_text")
        .agg(expr("count(*) AS n"))
    )
    # Zero-count placeholder rows ensure every column gets a summary even when the table is empty.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no", "0L AS n"
    )
    summaries = (
        union_all([value_counts, placeholders])
        .groupBy("column_no")
        .agg(
            *exprs(
                "0 AS rank_no",
                "sum(n) AS n",
                "sum(if(value_text IS NULL, n, 0)) AS n_null",
                "count(value_text) AS n_distinct",
            )
        )
    )
    # Sorting nulls last, rather than filtering them out first, lets both branches share one shuffle.
    frequency_order = [isnull("value_text"), desc("n"), "value_text"]
    top_values = get_top_k_per_group(
        value_counts, ["column_no"], frequency_order, top_n
    ).filter("value_text IS NOT NULL")

    report = (
        union_all([summaries, top_values])
        .orderBy("column_no", "rank_no")
        .limit(len(columns) * (top_n + 1))
    )
    return report.selectExpr(
        f"array({', '.join(map(string_literal, columns))})[column_no] AS column_name",
        "rank_no",
        "if(rank_no = 0, 'summary', 'top') AS kind",
        "value_text",
        "n",
        "CAST(if(rank_no > 0, 100BD * n / max(n) OVER (PARTITION BY column_no), NULL) AS decimal(5,2)) AS pct",
        "n_null",
        "n_distinct",
    )


def profile_dates(
    df: DataFrame, column: str, units: Sequence[str] = ("month",), limit: int = 60
) -> DataFrame:
    """For each unit, return a 'summary' row with the column's range, then the latest `limit` non-empty periods."""
    if not units or set(units) - set(DATE_UNITS):
        raise ValueError(f"units must be among {DATE_UNITS}, got {units}")
    require_positive(limit=limit)
    daily_stats = (
        df.selectExpr(f"CAST({quoted(column)} AS timestamp_ntz) AS moment")
        .groupBy(period_start("moment", "day").alias("day"))
        .agg(
            *exprs("count(*) AS n", "min(moment) AS first_at", "max(moment) AS last_at")
        )
    )
    # A zero-count placeholder with a null day ensures every unit gets a summary even when the table is empty.
    daily_stats = union_all([daily_stats, df.sparkSession.sql("SELECT 0L AS n")])
    period_starts = create_map(
        *(item for unit in units for item in (lit(unit), period_start("day", unit)))
    )
    period_stats = (
        daily_stats.select("*", explode(period_starts).alias("bucket_unit", "start"))
        .selectExpr(
            "*", "stack(2, 'summary', NULL, 'bucket', start) AS (kind, bucket_start)"
        )
        .filter("kind = 'summary' OR day IS NOT NULL")
        .groupBy("bucket_unit", "kind", "bucket_start")
        .agg(
            *exprs(
                "sum(n) AS n",
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(if(day IS NULL, n, 0)) AS n_null",
            )
        )
    )
    latest_periods = get_top_k_per_group(
        period_stats, ["bucket_unit"], [desc_nulls_first("bucket_start")], limit + 1
    )
    return latest_periods.selectExpr(
        "bucket_unit",
        "rank_no - 1 AS rank_no",
        "kind",
        "CAST(bucket_start AS timestamp_ntz) AS bucket_start",
        "n",
        *(
            f"if(kind = 'summary', {name}, NULL) AS {name}"
            for name in ("first_at", "last_at", "n_null")
        ),
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Estimate which values occur in at least `min_share` of the rows. All `columns` must have the same type.

    Every such value is reported, and none below half that frequency. Tasks keep fixed-size sketches,
    so there is no shuffle by value, regardless of cardinality.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {min_share}")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(SKETCH_SIZE_FACTOR / min_share)
    sketches_sql = ", ".join(
        f"{string_literal(name)}, approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS n_total", f"map({sketches_sql}) AS sketches")
        .selectExpr("explode(sketches) AS (column_name, leaders)", "n_total")
        .selectExpr(
            "column_name", "inline(leaders) AS (frequent_value, est_count)", "n_total"
        )
        .filter(
            f"frequent_value IS NOT NULL AND est_count >= {0.75 * min_share}D * n_total"
        )
    )
