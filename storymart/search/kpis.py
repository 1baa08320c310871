"""Online search KPIs computed from the search log and agent feedback.

Both tables may contain duplicates. Feedback is aggregated to one row per search and rank before it is joined to
the log, so double clicks and searches with very many events neither distort the metrics nor cause join skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storymart.functions.sql import exprs
from storymart.operators.ranking import get_percentile_rows
from storymart.runtime import materialize, union_all

LATENCIES = ("total_ms", "rerank_ms")
THRESHOLDS_PCT = range(0, 100, 5)

# Percentiles have a relative rank error of 1 / PERCENTILE_ACCURACY. The HLL sketch uses 2 ** SKETCH_BITS registers.
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def aggregate_feedback(feedback: DataFrame) -> DataFrame:
    """Aggregate events into `clicked`, `useful`, `applied` and `no_relevant` flags per `search_id` and `rank_no`."""
    event_kinds = {
        "clicked": "click",
        "useful": "useful",
        "applied": "apply",
        "no_relevant": "no_relevant",
    }
    flag_exprs = (
        f"bool_or(event_kind = '{kind}') AS {name}"
        for name, kind in event_kinds.items()
    )
    return feedback.groupBy("search_id", "rank_no").agg(*exprs(*flag_exprs))


def label_suggestions(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one row per suggestion shown, with `search_id`, `rank_no`, its fields and a `useful` label."""
    impressions = (
        log.selectExpr("search_id", "posexplode(suggestions) AS (place, suggestion)")
        .selectExpr("search_id", "place + 1 AS rank_no", "suggestion.*")
        .dropDuplicates(["search_id", "rank_no"])
    )
    labelled = impressions.join(
        aggregate_feedback(feedback.filter("event_kind = 'useful'")),
        ["search_id", "rank_no"],
        "left",
    )
    return labelled.selectExpr(
        *impressions.columns, "coalesce(useful, false) AS useful"
    )


def compute_retrieval_kpis(
    log: DataFrame, feedback: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute usefulness, MRR, click and apply rates, exact p95 latencies and coverage, optionally grouped by `by`.

    Click and apply rates are per suggestion; the other rates are per search. Coverage is the fraction of searches
    with a project (or partner) that returned a group from the same one. Rates and latencies with no data are null.
    """
    coverage_exprs = (
        f"if({entity}_id IS NULL, NULL, array_contains(suggestions.same_{entity}, true) IS TRUE) AS {entity}_covered"
        for entity in ("project", "partner")
    )
    searches = materialize(
        log.selectExpr(
            "search_id",
            *by,
            *LATENCIES,
            "greatest(size(suggestions), 0) AS n_shown",
            *coverage_exprs,
        ).distinct()
    )
    valid_rank_sql = "rank_no BETWEEN 1 AND n_shown"
    outcomes = (
        searches.join(aggregate_feedback(feedback), "search_id", "left")
        .groupBy("search_id", *by, "n_shown", "project_covered", "partner_covered")
        .agg(
            *exprs(
                f"count_if(clicked AND {valid_rank_sql}) AS n_clicked",
                f"count_if(applied AND {valid_rank_sql}) AS n_applied",
                f"max(if(useful AND {valid_rank_sql} AND rank_no <= 5, 1 / rank_no, 0)) AS reciprocal_rank",
                "bool_or(no_relevant IS TRUE) AS no_relevant",
            )
        )
    )
    latencies = searches.unpivot([*by, "search_id"], list(LATENCIES), "latency", "ms")
    p95_latencies = get_percentile_rows(
        latencies, [*by, "latency"], "ms", "search_id", 95
    )
    return (
        union_all([outcomes, p95_latencies])
        .groupBy(*by)
        .agg(
            *exprs(
                "count(n_shown) AS n_searches",
                "coalesce(sum(n_shown), 0) AS n_suggestions",
                "avg(int(reciprocal_rank > 0)) AS useful_at_5",
                "avg(reciprocal_rank) AS mrr_at_5",
                "try_divide(sum(n_clicked), sum(n_shown)) AS click_rate",
                "try_divide(sum(n_applied), sum(n_shown)) AS apply_rate",
                "avg(int(no_relevant)) AS no_relevant_rate",
                *(
                    f"max(ms) FILTER (WHERE latency = '{name}') AS p95_{name}"
                    for name in LATENCIES
                ),
                "avg(int(project_covered)) AS project_coverage",
                "avg(int(partner_covered)) AS partner_coverage",
            )
        )
    )


def compute_threshold_curve(
    log: DataFrame, feedback: DataFrame, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compute retained suggestions, precision, recall and the share of searches answered per confidence threshold.

    Suggestions and searches are counted once, bucketed by the number of thresholds they meet, and the curve is
    derived from that small histogram. A null confidence meets no threshold.
    """
    thresholds = sorted(set(thresholds_pct))
    level_sql = (
        " + ".join(f"if(confidence >= {pct / 100}D, 1, 0)" for pct in thresholds)
        + " AS level"
    )
    suggestions = label_suggestions(log, feedback).selectExpr(
        level_sql, "false AS is_search", "useful"
    )
    max_confidences = log.selectExpr(
        "search_id", "array_max(suggestions.confidence) AS confidence"
    ).distinct()
    histogram = (
        union_all(
            [suggestions, max_confidences.selectExpr(level_sql, "true AS is_search")]
        )
        .groupBy("level", "is_search", "useful")
        .agg(expr("count(*) AS n"))
    )
    # A zero-count placeholder row ensures every threshold appears in the output, even when the log is empty.
    return (
        union_all([histogram, log.sparkSession.sql("SELECT 0L AS n")])
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, thresholds))})) AS (place, threshold_pct)",
        )
        .groupBy("threshold_pct")
        .agg(
            *exprs(
                "sum(if(level > place AND NOT is_search, n, 0)) AS n_kept",
                "sum(if(level > place AND useful, n, 0)) AS n_useful_kept",
                "sum(if(useful, n, 0)) AS n_useful",
                "sum(if(level > place AND is_search, n, 0)) AS n_answered",
                "sum(if(is_search, n, 0)) AS n_searches",
            )
        )
        .selectExpr(
            "threshold_pct",
            "n_kept",
            "n_useful_kept",
            "try_divide(n_useful_kept, n_kept) AS useful_share",
            "try_divide(n_useful_kept, n_useful) AS useful_recall",
            "try_divide(n_answered, n_searches) AS answered_share",
        )
    )


def estimate_daily_latency(log: DataFrame) -> DataFrame:
    """Count searches and estimate distinct tickets and p95 latencies per day. A null `search_day` marks the total."""
    searches = log.selectExpr(
        "search_id", "to_date(searched_at) AS search_day", "ticket_id", *LATENCIES
    )
    return (
        searches.dropDuplicates(["search_id"])
        .rollup("search_day")
        .agg(
            *exprs(
                "count(*) AS n_searches",
                f"hll_sketch_estimate(hll_sketch_agg(ticket_id, {SKETCH_BITS})) AS n_tickets",
                *(
                    f"approx_percentile({name}, 0.95, {PERCENTILE_ACCURACY}) AS p95_{name}"
                    for name in LATENCIES
                ),
            )
        )
    )
