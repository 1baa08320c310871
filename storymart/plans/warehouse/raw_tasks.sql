-- The tasks in scope under the warehouse's names.
-- uses: assignee_lists
SELECT id AS hu_id, parent_id AS hu_parent_id, project_id, owner_id AS owner_user_id, assignee_user_ids,
       description AS description_raw, t.* EXCLUDE (id, parent_id, project_id, owner_id, description)
FROM project_task t
LEFT JOIN assignee_lists ON task_id = id
WHERE create_date >= TIMESTAMP '2024-10-02'
