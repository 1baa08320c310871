-- The work on each ticket.
-- uses: node_table
SELECT coalesce(t.id, n.helpdesk_ticket_id) AS ticket_id, t.id IS NOT NULL AS ticket_exists,
       list_sort(list_distinct(list(group_id))) AS group_ids, count(node_id) AS n_nodes,
       count(*) FILTER (state = '1_done') AS done_nodes,
       coalesce(sum(effective_hours), 0)::DECIMAL(18, 2) AS effective_hours, max(write_date) AS last_write_date
FROM helpdesk_ticket t
FULL JOIN (SELECT * FROM node_table WHERE helpdesk_ticket_id IS NOT NULL) n ON n.helpdesk_ticket_id = t.id
GROUP BY 1, 2
