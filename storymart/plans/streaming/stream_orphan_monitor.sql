-- The final findings.
SELECT change_id, 'partner_id' AS column_name, id AS task_id, partner_id AS bad_value, received_at
FROM project_task_change
WHERE change_kind != 'delete' AND partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM res_partner)
UNION
SELECT change_id, 'helpdesk_ticket_id', id, helpdesk_ticket_id, received_at
FROM project_task_change
WHERE change_kind != 'delete' AND helpdesk_ticket_id IS NOT NULL
  AND helpdesk_ticket_id NOT IN (SELECT id FROM helpdesk_ticket)
