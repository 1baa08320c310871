"""Joins on nullable or heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from storymart.functions.sql import quoted
from storymart.runtime import fits_broadcast, materialize_with_metrics

FIXED_WIDTH_TYPES = (
    BooleanType,
    NumericType,
    DateType,
    TimestampNTZType,
    TimestampType,
)

# Broadcast narrow tables up to this size when doing so avoids shuffling wide rows.
NARROW_TABLE_BYTES = 32 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join `lookup_df` to `df`, salting the join keys to spread hot keys across the shuffle partitions.

    The salt is a hash of the SQL expression `salt_expr`. Each row of `lookup_df` is replicated only to the salts
    that occur for its key, so rare keys add no extra copies. `df` is read twice. Null keys never match.
    """
    n_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = df.withColumn("_salt", expr(f"pmod(xxhash64({salt_expr}), {n_salts})"))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def prepare_lookup_table(
    df: DataFrame, max_bytes: int = 0, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Prepare per-key results to be joined back to rows with potentially skewed keys.

    The results are materialized and their size is measured. If they fit the session's broadcast threshold, the
    join needs no shuffle. Otherwise, adaptive execution can split skewed partitions, which it cannot do while
    one side of a join is still an aggregation. Also returns `n_rows`, `is_broadcast` and the named SQL aggregates.

    `max_bytes` raises the threshold for rows that are expensive to shuffle, unless the session disables broadcasts.
    """
    variable_width_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    size_exprs = [
        str(8 * (len(df.columns) + 1)),
        *(f"nvl(octet_length(string({name})), 0)" for name in variable_width_cols),
    ]
    table, metrics = materialize_with_metrics(
        df, n_bytes=f"sum({' + '.join(size_exprs)})", **metric_exprs
    )
    n_bytes = metrics["n_bytes"] or 0
    can_broadcast = fits_broadcast(
        df.sparkSession, 0 if n_bytes <= max_bytes else n_bytes
    )
    return broadcast(table) if can_broadcast else table, {
        **metrics,
        "is_broadcast": can_broadcast,
    }


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
    max_bytes: int = 0,
) -> DataFrame:
    """Broadcast-join `lookup_df` to `df` if `prepare_lookup_table` finds it small enough, else use `join_salted`."""
    lookup_df, metrics = prepare_lookup_table(lookup_df, max_bytes)
    if metrics["is_broadcast"]:
        return df.join(lookup_df, list(keys), how)
    return join_salted(df, lookup_df, keys, salt_expr, how)


@dataclass(frozen=True)
class IdSet:
    """An exact set of nullable integers for filtering wide rows without shuffling them.

    It is stored as a bitmap table with one row per 64 consecutive integers, so it can still be broadcast when a
    plain id list would be far too large. If the bitmap table is also too large, it falls back to a shuffle join.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdSet:
        """Build and materialize a set from the values of `column`."""
        word_index, bit_mask = cls._place(column)
        words = df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
        return cls(prepare_lookup_table(words, NARROW_TABLE_BYTES)[0])

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is in the set."""
        return self._join(df, column, "left_semi")

    def drop(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is not in the set."""
        return self._join(df, column, "left_anti")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        word_index, bit_mask = self._place(column)
        return df.join(
            self.words, expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"), how
        )

    @staticmethod
    def _place(column: str) -> tuple[str, str]:
        """Return SQL for a value's word index and bit mask. Null uses a sentinel index that no integer maps to."""
        value = f"bigint({quoted(column)})"
        return (
            f"nvl(shiftright({value}, 6), {1 << 62}L)",
            f"shiftleft(1L, int(nvl({value}, 0) & 63))",
        )
