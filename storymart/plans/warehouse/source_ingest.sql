-- Rows, distinct rows and null cells of each dumped table.
WITH dumped AS (
    SELECT 'project_task' AS table_name, to_json(t) AS cells FROM project_task t
    UNION ALL SELECT 'project_task_user_rel', to_json(t) FROM project_task_user_rel t
    UNION ALL SELECT 'res_partner', to_json(t) FROM res_partner t
    UNION ALL SELECT 'helpdesk_ticket', to_json(t) FROM helpdesk_ticket t
    UNION ALL SELECT 'ir_model', to_json(t) FROM ir_model t
    UNION ALL SELECT 'ir_model_data', to_json(t) FROM ir_model_data t
    UNION ALL SELECT 'ir_module_module', to_json(t) FROM ir_module_module t
)
SELECT table_name, n_columns, count(cells) AS n_rows, count(DISTINCT cells) AS n_distinct_rows,
       coalesce(sum(n_columns - list_count(cells ->> '$.*')), 0)::BIGINT AS n_null_cells
FROM (VALUES ('project_task', 24), ('project_task_user_rel', 2), ('res_partner', 5), ('helpdesk_ticket', 6),
             ('ir_model', 3), ('ir_model_data', 5), ('ir_module_module', 2)) declared(table_name, n_columns)
LEFT JOIN dumped USING (table_name)
GROUP BY table_name, n_columns
