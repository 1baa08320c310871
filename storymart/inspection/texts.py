"""Data quality profiling for text columns that may contain HTML: empty values, Gherkin keywords and lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storymart.functions.sql import exprs, quoted
from storymart.functions.text import (
    clean_text,
    has_feature,
    has_scenario,
    has_steps,
    plain_text,
)
from storymart.runtime import repartition_small_input

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def text_flags(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return each row's `keep` columns, tag-stripped text, plain-text length and quality flags (never null).

    A text containing only spaces is both `is_empty` and `is_html_only`; a null text is `is_null` and `is_empty`.
    """
    passthrough_cols = [quoted(name) for name in keep]
    texts = repartition_small_input(
        df.selectExpr(*passthrough_cols, f"CAST({quoted(column)} AS STRING) AS _raw")
    )
    return texts.withColumn("_plain", plain_text("_raw")).select(
        *passthrough_cols,
        clean_text("_raw").alias(f"{column}_clean"),
        *exprs(
            "length(_plain) AS plain_len",
            "_raw IS NULL AS is_null",
            "coalesce(trim(_raw) = '', true) AS is_empty",
            "coalesce(_raw != '', false) AND _plain = '' AS is_html_only",
        ),
        has_feature("_plain").alias("has_feature"),
        has_scenario("_plain").alias("has_scenario"),
        has_steps("_plain").alias("has_gwt"),
    )


def profile_text(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `text_flags` into flag counts and exact length statistics, optionally grouped by `by`.

    Null texts have length 0 and are not counted in `n_empty`. Percentiles are interpolated from a histogram
    with one row per plain-text length, so their cost does not grow with the number of texts.
    """
    count_conditions = {
        "n_total": "true",
        "n_null": "is_null",
        "n_empty": "is_empty AND NOT is_null",
        "n_html_only": "is_html_only",
        "n_has_feature": "has_feature",
        "n_has_scenario": "has_scenario",
        "n_has_gwt": "has_gwt",
    }
    group_cols = [quoted(name) for name in by]
    histogram = (
        text_flags(df, column, keep=by)
        .groupBy(*group_cols, "plain_len")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
    )
    return histogram.groupBy(*group_cols).agg(
        *exprs(
            "coalesce(sum(n_total), 0) AS n_total",
            *(
                f"sum({name}) AS {name}"
                for name in count_conditions
                if name != "n_total"
            ),
            "min(plain_len) AS plain_len_min",
            "CAST(1BD * sum(plain_len * n_total) / sum(n_total) AS decimal(12,2)) AS plain_len_avg",
            "percentile(plain_len, array(0.5, 0.95), n_total)[0] AS plain_len_p50",
            "percentile(plain_len, array(0.5, 0.95), n_total)[1] AS plain_len_p95",
            "max(plain_len) AS plain_len_max",
        )
    )


def estimate_text_lengths(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the p50 and p95 plain-text length with mergeable sketches. The count and maximum are exact."""
    percentiles_sql = (
        f"approx_percentile(plain_len, array(0.5, 0.95), {PERCENTILE_ACCURACY})"
    )
    return (
        text_flags(df, column, keep=by)
        .groupBy(*map(quoted, by))
        .agg(
            *exprs(
                "count(*) AS n_total",
                f"{percentiles_sql}[0] AS plain_len_p50",
                f"{percentiles_sql}[1] AS plain_len_p95",
                "max(plain_len) AS plain_len_max",
            )
        )
    )
