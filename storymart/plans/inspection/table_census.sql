-- The row count of each lake table.
-- omits: total_size_bytes, total_size
WITH counts AS (
    SELECT 'project_task' AS table_name, count(*) AS est_rows FROM project_task
    UNION ALL SELECT 'project_task_user_rel', count(*) FROM project_task_user_rel
    UNION ALL SELECT 'res_partner', count(*) FROM res_partner
    UNION ALL SELECT 'helpdesk_ticket', count(*) FROM helpdesk_ticket
    UNION ALL SELECT 'ir_model', count(*) FROM ir_model
    UNION ALL SELECT 'ir_model_data', count(*) FROM ir_model_data
    UNION ALL SELECT 'ir_module_module', count(*) FROM ir_module_module
    UNION ALL SELECT 'project_task_change', count(*) FROM project_task_change
    UNION ALL SELECT 'group_vector', count(*) FROM group_vector
    UNION ALL SELECT 'embedding_trial', count(*) FROM embedding_trial
    UNION ALL SELECT 'search_log', count(*) FROM search_log
    UNION ALL SELECT 'search_feedback', count(*) FROM search_feedback
)
SELECT row_number() OVER (ORDER BY est_rows DESC, table_name)::INT AS rank_no, * FROM counts
