"""Helpers for making keep/drop decisions on narrow rows and applying them without shuffling text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from storymart.functions.sql import exprs, quoted
from storymart.operators.joins import prepare_lookup_table

# IDs may be null or duplicated, so rows are keyed by ID and text hash. Rows with the same key are interchangeable.
ROW_KEY = "struct(doc_id, xxhash64(text) AS text_hash) AS row_key"

# Lookup tables with a measured size up to this limit are broadcast when that avoids shuffling the text.
MAX_LOOKUP_BYTES = 32 << 20


def get_passthrough_columns(
    columns: Sequence[str], result_columns: Sequence[str]
) -> list[str]:
    """Return the input column names quoted for SQL, excluding any replaced by a result column of the same name."""
    return [quoted(name) for name in columns if name.lower() not in result_columns]


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept, with all their columns, deduplicated by row key.

    `decisions` holds a `kept` flag and a row count (`n_rows`) for each `row_key`.
    """
    flagged_keys = decisions.filter("NOT kept OR n_rows > 1").select("row_key", "kept")
    flagged_keys, metrics = prepare_lookup_table(
        flagged_keys, MAX_LOOKUP_BYTES, n_repeated="count_if(kept)"
    )
    joined = docs.select(*exprs(ROW_KEY), struct("*").alias("row")).join(
        flagged_keys, "row_key", "left"
    )
    kept_rows = joined.filter("kept IS NULL")
    if metrics["n_repeated"]:
        kept_rows = kept_rows.union(joined.filter("kept").dropDuplicates(["row_key"]))
    return kept_rows.select("row.*")
