"""Top-k, row numbers and exact percentiles that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from storymart.functions.sql import exprs, quoted
from storymart.operators.joins import join_null_safe
from storymart.runtime import materialize

SortOrder = Sequence[Column | str]


def require_positive(**parameters: int) -> None:
    """Raise `ValueError` if any count or limit is below 1."""
    for name, value in parameters.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def get_top_n(
    df: DataFrame, order: SortOrder, limit: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top `limit` rows with a 1-based rank as the first column. Each task emits at most `limit` rows."""
    require_positive(limit=limit)
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias(rank), "*")


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based rank.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `k` rows per input task.
    This applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    require_positive(k=k)
    window = Window.partitionBy(*map(quoted, by)).orderBy(*order)
    return df.withColumn(rank, row_number().over(window)).filter(f"{rank} <= {k}")


def with_group_position(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and the `group_size`. `by` may be empty."""
    position_expr = "_earlier + _row - _first_row + 1 AS position"
    return _range_partition_with_offsets(df, by, order, "1L").selectExpr(
        *map(quoted, df.columns), position_expr, "_whole AS group_size"
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_expr: str
) -> DataFrame:
    """Add `running_total`, the per-group cumulative sum of SQL expression `value_expr`, including the current row."""
    partition_cumsum = f"sum({value_expr}) OVER (PARTITION BY {', '.join([*by, '_slice'])} ORDER BY _row)"
    total_expr = f"_earlier + {partition_cumsum} AS running_total"
    return _range_partition_with_offsets(df, by, order, value_expr).selectExpr(
        *map(quoted, df.columns), total_expr
    )


def _range_partition_with_offsets(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_expr: str
) -> DataFrame:
    """Range-partition and sort the rows, adding per-group offsets and totals of `value_expr`.

    `_earlier` is the group's sum over preceding partitions, and `_whole` is its sum over all partitions.
    Range partitioning splits the rows evenly, so a skewed group spans many tasks and the group window only sees
    per-partition sums. `order` should end with a unique column, as tied rows cannot be split across partitions.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets = (
        numbered.groupBy(*by, "_slice")
        .agg(*exprs(f"sum({value_expr}) AS _own", "min(_row) AS _first_row"))
        .selectExpr(
            "*",
            f"sum(_own) OVER ({partition_clause} ORDER BY _slice) - _own AS _earlier",
        )
        .selectExpr("*", f"sum(_own) OVER ({partition_clause}) AS _whole")
    )
    return join_null_safe(numbered, offsets, [*by, "_slice"])


def get_percentile_rows(
    df: DataFrame, by: Sequence[str], value_col: str, tiebreak_col: str, percent: int
) -> DataFrame:
    """Return the nearest-rank percentile row of each group.

    This is the row at position ceiling(percent / 100 * n) among the group's n non-null values in ascending order.
    `tiebreak_col` must be unique within a group. Groups with no non-null values are omitted.
    """
    ranked = with_group_position(
        df.filter(f"{value_col} IS NOT NULL"), by, [value_col, tiebreak_col]
    )
    return ranked.filter(f"position = ({percent} * group_size + 99) DIV 100").drop(
        "position", "group_size"
    )
