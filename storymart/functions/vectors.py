"""Row-wise vector arithmetic, always in double precision. Arguments are names of array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _l2_norm_sql(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))"


def l2_norm(vector: str) -> Column:
    """Compute the L2 (Euclidean) norm."""
    return expr(_l2_norm_sql(vector))


def is_nonzero(vector: str) -> Column:
    """Check whether the vector has at least one non-zero element."""
    return expr(f"array_max({vector}) > 0 OR array_min({vector}) < 0")


def cosine(left: str, right: str) -> Column:
    """Compute cosine similarity.

    Returns 0 if either vector is all zeros and null if either is null. Fails if the dimensions differ.
    """
    dot = f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    return expr(
        f"""CASE WHEN {left} IS NULL OR {right} IS NULL THEN NULL
                 WHEN size({left}) != size({right}) THEN raise_error('Vectors differ in size')
                 ELSE coalesce(try_divide({dot}, {_l2_norm_sql(left)} * {_l2_norm_sql(right)}), 0D) END"""
    )
