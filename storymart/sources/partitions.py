"""SQL expressions for range partitioning a table by an id column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

IDS_PER_PARTITION = 1 << 20

# Partition numbers wrap at this limit, so outlier ids cannot create an unbounded number of directories.
MAX_PARTITIONS = 1 << 16


def estimate_id_spacing(df: DataFrame, column: str) -> float:
    """Estimate the mean gap between consecutive ids from the range between the 1st and 99th percentiles."""
    n_rows, bounds = df.selectExpr(
        f"count({column})", f"approx_percentile({column}, array(0.01, 0.99), 1000)"
    ).first()
    return (bounds[1] - bounds[0] + 1) / n_rows if n_rows else 1.0


def id_range_partition_sql(
    column: str, spacing: float = 1.0, n_ids: int | None = None
) -> str:
    """Return SQL that maps `column` to a partition number, with each range covering `n_ids` ids `spacing` apart."""
    range_width = min(math.ceil(spacing * (n_ids or IDS_PER_PARTITION)), 1 << 62)
    return f"pmod(nvl({column}, 0) DIV {range_width}L, {MAX_PARTITIONS})"
