"""Business reports on the node and group tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storymart.functions.sql import exprs
from storymart.operators.forest import aggregate_subtrees
from storymart.operators.joins import prepare_lookup_table
from storymart.runtime import union_all
from storymart.warehouse.tasks import DONE

TOTAL_HOURS_TYPE = "decimal(18,2)"


def build_ticket_group_links(nodes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the linked groups and effort totals for each ticket that is in `tickets` or referenced by a node."""
    ticket_effort = (
        nodes.filter("helpdesk_ticket_id IS NOT NULL")
        .groupBy(expr("helpdesk_ticket_id AS ticket_id"))
        .agg(
            *exprs(
                "sort_array(collect_set(group_id)) AS group_ids",
                "count(*) AS n_nodes",
                f"count_if(state = '{DONE}') AS done_nodes",
                "sum(effective_hours) AS effective_hours",
                "max(write_date) AS last_write_date",
            )
        )
    )
    return ticket_effort.join(
        tickets.selectExpr("id AS ticket_id", "true AS known"), "ticket_id", "full"
    ).selectExpr(
        "ticket_id",
        "known IS NOT NULL AS ticket_exists",
        "coalesce(group_ids, array()) AS group_ids",
        "coalesce(n_nodes, 0) AS n_nodes",
        "coalesce(done_nodes, 0) AS done_nodes",
        f"CAST(coalesce(effective_hours, 0) AS {TOTAL_HOURS_TYPE}) AS effective_hours",
        "last_write_date",
    )


def aggregate_project_partner_effort(
    groups: DataFrame, nodes: DataFrame, partners: DataFrame
) -> DataFrame:
    """Aggregate groups, nodes, hours, distinct tickets and distinct assignees by each group's project and customer.

    Tickets and assignees are counted from exploded node rows, which avoids building per-group id arrays.
    """
    group_lookup, _ = prepare_lookup_table(
        groups.selectExpr(
            "group_id",
            "project_id",
            "partner_id",
            "1L AS n_groups",
            "bigint(done_nodes = node_count) AS n_done_groups",
            "bigint(node_count) AS n_nodes",
            "sum_allocated_hours AS allocated_hours",
            "sum_effective_hours AS effective_hours",
        )
    )
    referenced_ids_sql = (
        "concat(array(helpdesk_ticket_id), coalesce(assignee_user_ids, array()))"
    )
    distinct_references = (
        nodes.selectExpr("group_id", f"posexplode({referenced_ids_sql}) AS (place, id)")
        .filter("id IS NOT NULL")
        .join(group_lookup, "group_id")
        .selectExpr("project_id", "partner_id", "id", "bigint(place = 0) AS n_tickets")
        .distinct()
        .selectExpr(
            "project_id", "partner_id", "n_tickets", "1 - n_tickets AS n_assignees"
        )
    )
    measure_types = {
        **dict.fromkeys(("n_groups", "n_done_groups", "n_nodes"), "bigint"),
        **dict.fromkeys(("allocated_hours", "effective_hours"), TOTAL_HOURS_TYPE),
        **dict.fromkeys(("n_tickets", "n_assignees"), "bigint"),
    }
    return (
        union_all([group_lookup, distinct_references])
        .groupBy("project_id", "partner_id")
        .agg(
            *exprs(
                *(
                    f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
                    for name, dtype in measure_types.items()
                )
            )
        )
        .join(
            partners.selectExpr("id AS partner_id", "name AS partner_name"),
            "partner_id",
            "left",
        )
        .selectExpr("project_id", "partner_id", "partner_name", *measure_types)
    )


def build_subtree_rollup(nodes: DataFrame) -> DataFrame:
    """Return the size, story count, done count, height and hours of each node's subtree, across group boundaries."""
    count_cols = ("n_nodes", "n_functional", "done_nodes")
    hour_cols = ("allocated_hours", "effective_hours")
    node_measures = nodes.selectExpr(
        "node_id AS id",
        "parent_id",
        "depth",
        "1L AS n_nodes",
        "bigint(is_functional) AS n_functional",
        f"bigint(state <=> '{DONE}') AS done_nodes",
        *hour_cols,
    )
    return aggregate_subtrees(node_measures, [*count_cols, *hour_cols]).selectExpr(
        "id AS node_id",
        *count_cols,
        "height",
        *(f"CAST({name} AS {TOTAL_HOURS_TYPE}) AS {name}" for name in hour_cols),
    )
