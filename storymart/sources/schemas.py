"""Schemas of the source tables."""

from __future__ import annotations

# One row per task (user story).
TASK_TYPES = {
    "id": "bigint",
    "parent_id": "bigint",
    "project_id": "bigint",
    "owner_id": "bigint",
    "description": "string",
    "allocated_hours": "double",
    "effective_hours": "double",
    "remaining_hours": "double",
    "total_hours_spent": "double",
    "progress": "double",
    "state": "string",
    "stage_id": "bigint",
    "priority": "string",
    "active": "boolean",
    "date_assign": "timestamp_ntz",
    "date_deadline": "timestamp_ntz",
    "date_end": "timestamp_ntz",
    "create_date": "timestamp_ntz",
    "write_date": "timestamp_ntz",
    "company_id": "bigint",
    "partner_id": "bigint",
    "helpdesk_ticket_id": "bigint",
    "sale_order_id": "bigint",
    "sale_line_id": "bigint",
}
TASK_COLUMNS = tuple(TASK_TYPES)
_TASK = ", ".join(f"{name} {data_type}" for name, data_type in TASK_TYPES.items())

# Tables in an ERP dump.
ERP_SCHEMAS = {
    "project_task": _TASK,
    "project_task_user_rel": "task_id bigint, user_id bigint",
    "res_partner": "id bigint, name string, vat string, email string, active boolean",
    "helpdesk_ticket": """
        id bigint, ticket_text string, project_id bigint, partner_id bigint, create_date timestamp_ntz,
        embedding array<float>""",
    "ir_model": "id bigint, model string, name string",
    "ir_model_data": "id bigint, module string, name string, model string, res_id bigint",
    "ir_module_module": "name string, state string",
}

# All lake tables: the ERP dump, the task change feed, stored vectors, benchmark calls and the search logs.
LAKE_SCHEMAS = {
    **ERP_SCHEMAS,
    "project_task_change": f"change_id bigint, change_kind string, received_at timestamp_ntz, {_TASK}",
    "group_vector": """
        group_id bigint, embedding_type string, project_id bigint, partner_id bigint,
        embedded_at timestamp_ntz, embedding array<float>""",
    "embedding_trial": """
        run_id bigint, model_id string, group_id bigint, project_id bigint, partner_id bigint,
        embedding_text string, vector_1 array<float>, vector_2 array<float>,
        latency_1_ms double, latency_2_ms double, called_at timestamp_ntz""",
    "search_log": """
        search_id bigint, ticket_id bigint, project_id bigint, partner_id bigint, variant_name string,
        searched_at timestamp_ntz, total_ms double, rerank_ms double,
        suggestions array<struct<
            group_id: bigint, confidence: double, vector_score: double, lexical_score: double,
            same_project: boolean, same_partner: boolean>>""",
    "search_feedback": """
        event_id bigint, search_id bigint, rank_no int, event_kind string, user_id bigint,
        event_at timestamp_ntz, received_at timestamp_ntz""",
}

# All tables that jobs read by name: the lake tables and the assignee change feed.
TABLE_SCHEMAS = {
    **LAKE_SCHEMAS,
    "assignee_change": """
        change_id bigint, change_kind string, received_at timestamp_ntz, task_id bigint, user_id bigint""",
}
