"""The node and group tables, both built from the output of `build_group_members`.

Groups are not derived from the node table: nodes round each value, while groups sum the unrounded values
and round once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from storymart.functions.numbers import to_decimal_checked
from storymart.functions.sql import exprs
from storymart.functions.text import clean_text
from storymart.functions.times import time_literal, utc_now
from storymart.warehouse.structure import STRUCTURE_FLAGS
from storymart.warehouse.tasks import CANCELED, DONE, HOUR_COLUMNS, IN_PROGRESS

# Storage types for hours and progress, and the maximum value that fits the progress type.
HOURS_TYPE = "decimal(12,2)"
PROGRESS_TYPE = "decimal(5,2)"
PROGRESS_LIMIT = "999.99"

# Sum as decimals so that results do not depend on row order.
EXACT_TYPE = "decimal(32,20)"
EXACT_LIMIT = "1e12"

STATE_COUNTS = {
    "done_nodes": DONE,
    "in_progress_nodes": IN_PROGRESS,
    "canceled_nodes": CANCELED,
}
COLLECTED_ID_COLUMNS = (
    "helpdesk_ticket_id",
    "sale_order_id",
    "sale_line_id",
    "owner_user_id",
)
ID_LIST_COLUMNS = (*(f"{name}s" for name in COLLECTED_ID_COLUMNS), "assignee_user_ids")
PARTNER_PROVENANCE_COLUMNS = ("partner_source", "n_partners", "n_agreeing")


def node_table(members: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row per task with its group, cleaned text, flags and rounded measures. Null measures become 0."""
    return members.select(
        *exprs(
            "hu_id AS node_id",
            "group_id",
            "hu_parent_id AS parent_id",
            "project_id",
            "partner_id",
        ),
        *exprs(
            "depth", "state", "active", "priority", "owner_user_id", "assignee_user_ids"
        ),
        *(
            to_decimal_checked(f"coalesce({name}, 0)", HOURS_TYPE, name).alias(name)
            for name in HOUR_COLUMNS
        ),
        _clamp_and_cast_progress("coalesce(progress, 0)").alias("progress"),
        *exprs(
            "helpdesk_ticket_id",
            "sale_order_id",
            "sale_line_id",
            "create_date",
            "write_date",
        ),
        "description_raw",
        clean_text("description_raw").alias("description_clean"),
        *STRUCTURE_FLAGS,
        *_build_audit_columns(now),
    )


def build_group_facts(members: DataFrame) -> DataFrame:
    """Return one fixed-size row per group with its project, partner, size, dates, hours, progress and state counts.

    The partner is taken from the anchor, falling back to the most frequent among the members, with ties broken
    by lowest id. `partner_source`, `n_partners` and `n_agreeing` record how it was chosen.
    """
    return _aggregate_members(members).drop(*ID_LIST_COLUMNS)


def group_table(members: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row per group with its facts, sorted arrays of distinct linked ids, and audit columns.

    See `build_group_facts` for the facts.
    """
    return (
        _aggregate_members(members)
        .drop(*PARTNER_PROVENANCE_COLUMNS)
        .select("*", *_build_audit_columns(now))
    )


def _aggregate_members(members: DataFrame) -> DataFrame:
    """Compute all group aggregates in a single pass over the members. Spark prunes unused array columns.

    Members are pre-aggregated by group and partner, so finding the most frequent partner needs no in-memory
    frequency table, and ids are deduplicated before each shuffle.
    """
    in_range_sql = f"abs(progress) < {EXACT_LIMIT}"
    decimal_members = members.withColumns(
        {
            **{
                name: to_decimal_checked(name, EXACT_TYPE, name)
                for name in HOUR_COLUMNS
            },
            "usual_progress": expr(
                f"CAST(if({in_range_sql}, progress, 0) AS {EXACT_TYPE})"
            ),
            "wild_progress": expr(f"if(NOT {in_range_sql}, progress, 0)"),
        }
    )
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in (*HOUR_COLUMNS, "usual_progress", "wild_progress")
    ]
    per_partner = decimal_members.groupBy("group_id", "partner_id").agg(
        *exprs(
            "count(*) AS n",
            "bool_or(hu_id = group_id) AS has_anchor",
            "min(project_id) AS project_id",
            "min(root_id) AS root_id",
            "max(depth) AS max_depth",
            "min(create_date) AS min_create_date",
            "max(write_date) AS max_write_date",
            "count(progress) AS n_progress",
            *(
                f"count_if(state = '{state}') AS {name}"
                for name, state in STATE_COUNTS.items()
            ),
            *sum_exprs,
            *(f"collect_set({name}) AS {name}s" for name in COLLECTED_ID_COLUMNS),
            "array_distinct(flatten(collect_set(distinct_assignee_ids))) AS assignee_user_ids",
        )
    )
    per_group = per_partner.groupBy("group_id").agg(
        *exprs(
            """min(struct(NOT has_anchor AS voted, -n AS lead, partner_id))
               FILTER (WHERE partner_id IS NOT NULL) AS chosen""",
            "count(partner_id) AS n_partners",
            "int(sum(n)) AS node_count",
            *(
                f"min({name}) AS {name}"
                for name in ("project_id", "root_id", "min_create_date")
            ),
            *(f"max({name}) AS {name}" for name in ("max_depth", "max_write_date")),
            "greatest(sum(n_progress), 1) AS n_progress",
            *(f"int(sum({name})) AS {name}" for name in STATE_COUNTS),
            *sum_exprs,
            *(
                f"sort_array(array_distinct(flatten(collect_set({name})))) AS {name}"
                for name in ID_LIST_COLUMNS
            ),
        )
    )
    mean_progress = when(
        expr("wild_progress = 0"),
        _clamp_and_cast_progress("usual_progress / n_progress"),
    ).otherwise(
        _clamp_and_cast_progress("(usual_progress + wild_progress) / n_progress")
    )
    return per_group.select(
        *exprs(
            "group_id",
            "project_id",
            "chosen.partner_id AS partner_id",
            "root_id",
            "node_count",
        ),
        *exprs("max_depth", "min_create_date", "max_write_date"),
        *(
            to_decimal_checked(f"coalesce({c}, 0)", HOURS_TYPE, f"sum_{c}").alias(
                f"sum_{c}"
            )
            for c in HOUR_COLUMNS
        ),
        mean_progress.alias("avg_progress"),
        *STATE_COUNTS,
        *exprs(
            "CASE WHEN chosen IS NULL THEN 'none' WHEN chosen.voted THEN 'most_frequent' ELSE 'anchor' END"
            " AS partner_source",
            "n_partners",
            "coalesce(-chosen.lead, 0) AS n_agreeing",
        ),
        *ID_LIST_COLUMNS,
    )


def _clamp_and_cast_progress(value_sql: str) -> Column:
    clamped_sql = f"least(greatest({value_sql}, -{PROGRESS_LIMIT}), {PROGRESS_LIMIT})"
    return to_decimal_checked(
        f"if(abs({value_sql}) < double('inf'), {clamped_sql}, {value_sql})",
        PROGRESS_TYPE,
        "progress",
    )


def _build_audit_columns(now: datetime | None) -> list[Column]:
    load_timestamp = time_literal(now or utc_now())
    return [
        expr("false AS is_deleted"),
        load_timestamp.alias("created_at"),
        load_timestamp.alias("updated_at"),
    ]
