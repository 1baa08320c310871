"""Duplicate detection by exact match, normalized text or transitively shared identifiers."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    desc,
    expr,
    posexplode,
    regexp_replace,
    trim,
)

from storymart.functions.sql import exprs, quoted
from storymart.functions.text import ascii_lower_case, lower_case
from storymart.operators.components import connected_components
from storymart.operators.joins import join_null_safe, prepare_lookup_table
from storymart.operators.ranking import get_top_k_per_group, get_top_n
from storymart.runtime import materialize

SAMPLE_SIZE = 5

# Identifies a row in a file-backed table. Valid only while the files are unchanged.
ROW_LOCATOR = "concat(_metadata.file_path, '#', _metadata.row_index)"


def find_duplicates(
    df: DataFrame,
    by: Sequence[str],
    locator: str = ROW_LOCATOR,
    min_count: int = 2,
    limit: int | None = 50,
) -> DataFrame:
    """Find values of `by` that occur at least `min_count` times, with their count `n`. Nulls compare as equal.

    `sample` contains the five lowest values of the SQL expression `locator`, such as a key column. With a
    `limit`, returns the most frequent values first, ranked in `rank_no`; with None, returns all, unordered.
    """
    if min_count < 2:
        raise ValueError(f"min_count must be at least 2, got {min_count}")
    if not by:
        raise ValueError("Name at least one column to group by")
    keys = [f"key_{i}" for i in range(len(by))]
    rows = df.selectExpr(*map(quoted, by), locator).toDF(*keys, "locator")
    duplicate_keys = (
        rows.groupBy(*keys).agg(expr("count(*) AS n")).filter(f"n >= {min_count}")
    )
    output_exprs = [
        *(f"{key} AS {quoted(name)}" for key, name in zip(keys, by)),
        "n",
        "sample",
    ]
    if limit is None:
        return _with_samples(duplicate_keys, rows, keys).selectExpr(*output_exprs)
    top_keys = get_top_n(duplicate_keys, [desc("n"), *map(asc_nulls_last, keys)], limit)
    return (
        _with_samples(top_keys, rows, keys)
        .orderBy("rank_no")
        .limit(limit)
        .selectExpr("rank_no", *output_exprs)
    )


def _with_samples(
    duplicate_keys: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `sample` of locators per duplicate key, limiting rows to the sample size before `collect_list`."""
    duplicate_rows = join_null_safe(
        rows.select(*keys, "locator"), prepare_lookup_table(duplicate_keys)[0], keys
    )
    sample_rows = get_top_k_per_group(
        duplicate_rows, keys, ["locator"], SAMPLE_SIZE, rank="copy_no"
    )
    return sample_rows.groupBy(*duplicate_keys.columns).agg(
        expr("sort_array(collect_list(locator)) AS sample")
    )


def comparison_key(text: Column | str) -> Column:
    """Normalize text by stripping accents, lowercasing, collapsing whitespace and trimming. Nulls are preserved."""

    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(decompose(text), r"\p{Mn}", "")
    return trim(regexp_replace(lower_case(unaccented), r"\s+", " "))


def find_normalized_duplicates(
    df: DataFrame, by: Sequence[str], locator: str = ROW_LOCATOR
) -> DataFrame:
    """Find duplicates in the `by` columns, ignoring differences in case, accents and spacing.

    Returns each column's `comparison_key` as `<column>_key`, the row count `n`, the number of distinct original
    spellings and a `sample` as in `find_duplicates`.
    """
    keys = [f"key_{i}" for i in range(len(by))]
    rows = materialize(
        df.select(
            *(comparison_key(quoted(name)).alias(key) for key, name in zip(keys, by)),
            *exprs(
                f"struct({', '.join(map(quoted, by))}) AS spelling",
                f"{locator} AS locator",
            ),
        )
    )
    duplicate_keys = (
        rows.groupBy(*keys, "spelling")
        .agg(expr("count(*) AS n"))
        .groupBy(*keys)
        .agg(*exprs("sum(n) AS n", "count(*) AS n_spellings"))
        .filter("n > 1")
    )
    key_exprs = [f"{key} AS {quoted(f'{name}_key')}" for key, name in zip(keys, by)]
    return _with_samples(duplicate_keys, rows, keys).selectExpr(
        *key_exprs, "n", "n_spellings", "sample"
    )


def find_duplicate_clusters(df: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    """Cluster rows that share a value in any `identifiers` column, directly or transitively.

    Rows must have a unique `id`. Values are trimmed and compared ignoring ASCII case; null and '' never match.
    Each row gets the lowest id in its cluster as `cluster_id`, plus the `cluster_size`. A row is linked only to
    the lowest id sharing each of its values, so even a heavily skewed placeholder adds just one edge per row.
    """
    values = array(*(ascii_lower_case(trim(quoted(name))) for name in identifiers))
    exploded = df.select("id", posexplode(values).alias("kind", "value")).filter(
        "value != ''"
    )
    value_stats = exploded.groupBy("kind", "value").agg(
        *exprs("min(id) AS first_id", "count(*) AS n")
    )
    shared, _ = prepare_lookup_table(value_stats.filter("n > 1"))
    components = connected_components(
        exploded.join(shared, ["kind", "value"]).selectExpr("id AS a", "first_id AS b")
    )

    labels = components.selectExpr("id", "component_id AS cluster_id")
    sizes, _ = prepare_lookup_table(
        labels.groupBy("cluster_id").agg(expr("count(*) + 1 AS cluster_size"))
    )
    return (
        df.select("id")
        .join(labels, "id", "left")
        .selectExpr("id", "coalesce(cluster_id, id) AS cluster_id")
        .join(sizes, "cluster_id", "left")
        .selectExpr("id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size")
    )
