"""Budget allocation across sources: capped weighted targets, and whole blocks by the Sainte-Laguë method.

Both operate on DataFrames, so they scale to one source per website.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from storymart.functions.sql import exprs
from storymart.operators.ranking import with_group_position

CLAIMS_PER_ROW = 4096


def compute_capped_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add a `target` column: each source's share of `budget`, proportional to `weight` and capped at `capacity`.

    The excess from capped sources is redistributed among the rest until no source exceeds its capacity.
    If total capacity is insufficient, the targets sum to less than `budget`.
    """
    target_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"capacity <= weight * {target_per_weight!r}D"
        n_capped, capped_total, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, capacity, 0))",
            f"sum(if({is_capped}, 0, CAST(weight AS DECIMAL(38, 18))))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                expr(f"least(double(capacity), weight * {target_per_weight!r}D)"),
            )
        target_per_weight = max(
            target_per_weight, (budget - capped_total) / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def allocate_shard_quotas(
    sources: DataFrame, n_seats: int, seats_per_shard: int
) -> DataFrame:
    """Apportion `n_seats` among rows of `source`, `votes` and `most_seats`, filling shards sequentially.

    A source's candidate seats 0, 1, 2, ... have the quotients votes / 1, votes / 3, votes / 5, ..., and seats go
    to the highest quotients, with ties broken by ascending source. The method is house-monotone (adding seats
    never revokes one), so any prefix of the shards is also a proportional apportionment.

    Returns `shard`, `source`, the source's `quota` of seats in that shard, and their starting index `first_seat`.
    """
    eligible_sources = sources.filter("votes > 0 AND most_seats > 0").selectExpr(
        "*", "votes AS weight", "most_seats AS capacity"
    )
    candidate_seats = (
        # Each source loses at most half a seat to rounding, which bounds the number of candidate seats it needs.
        compute_capped_targets(eligible_sources, n_seats + eligible_sources.count() / 2)
        .withColumn("last", expr("least(most_seats - 1, ceil(target))"))
        .withColumn("first", expr(f"explode(sequence(0, last, {CLAIMS_PER_ROW}))"))
        .repartition(
            int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "source",
            "first",
        )
        .withColumn(
            "seat",
            expr(
                f"explode(sequence(first, least(first + {CLAIMS_PER_ROW - 1}, last)))"
            ),
        )
        .selectExpr("source", "seat", "votes / (2 * seat + 1) AS quotient")
    )
    allocated_seats = with_group_position(
        candidate_seats, [], [desc("quotient"), asc_nulls_last("source")]
    ).filter(f"position <= {n_seats}")
    shard = expr(f"(position - 1) DIV {seats_per_shard} AS shard")
    return allocated_seats.groupBy(shard, "source").agg(
        *exprs("count(*) AS quota", "min(seat) AS first_seat")
    )
