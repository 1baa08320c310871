-- Totals of the group table per project and customer.
-- uses: group_table
SELECT project_id, partner_id, name AS partner_name, count(*) AS n_groups,
       count(*) FILTER (done_nodes = node_count) AS n_done_groups, sum(node_count)::BIGINT AS n_nodes,
       sum(sum_allocated_hours)::DECIMAL(18, 2) AS allocated_hours,
       sum(sum_effective_hours)::DECIMAL(18, 2) AS effective_hours,
       list_unique(flatten(list(helpdesk_ticket_ids)))::BIGINT AS n_tickets,
       list_unique(flatten(list(assignee_user_ids)))::BIGINT AS n_assignees
FROM group_table
LEFT JOIN res_partner ON id = partner_id
GROUP BY 1, 2, 3
