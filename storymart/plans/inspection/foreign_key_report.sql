-- The keys of the task table and their dangling rows.
WITH keys(directions, table_name, column_name, ref_table, on_delete, n_orphans) AS (VALUES
    (['outbound', 'inbound'], 'project_task', 'parent_id', 'project_task', 'n',
     (SELECT count(parent_id) FROM project_task WHERE parent_id NOT IN (SELECT id FROM project_task))),
    (['outbound'], 'project_task', 'partner_id', 'res_partner', 'n',
     (SELECT count(partner_id) FROM project_task WHERE partner_id NOT IN (SELECT id FROM res_partner))),
    (['outbound'], 'project_task', 'helpdesk_ticket_id', 'helpdesk_ticket', 'n',
     (SELECT count(helpdesk_ticket_id) FROM project_task
      WHERE helpdesk_ticket_id NOT IN (SELECT id FROM helpdesk_ticket))),
    (['inbound'], 'project_task_user_rel', 'task_id', 'project_task', 'c',
     (SELECT count(task_id) FROM project_task_user_rel WHERE task_id NOT IN (SELECT id FROM project_task)))
)
SELECT unnest(directions) AS direction, concat_ws('_', table_name, column_name, 'fkey') AS constraint_name, table_name,
       column_name, ref_table, 'id' AS ref_column, on_delete, 'a' AS on_update, n_orphans
FROM keys
