-- The raw view joined to the structure.
-- uses: raw_tasks, task_structure
SELECT *, anchor_task_id AS group_id FROM raw_tasks JOIN task_structure ON task_id = hu_id
