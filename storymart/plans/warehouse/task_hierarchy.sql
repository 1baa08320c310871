-- Walks down from the roots, so tasks caught by a cycle are never reached.
WITH RECURSIVE scoped AS (
    SELECT id, parent_id FROM project_task WHERE create_date >= TIMESTAMP '2024-10-02'
), reached AS (
    SELECT id AS task_id, id AS root_id, 0 AS depth
    FROM scoped child
    WHERE NOT EXISTS (SELECT 1 FROM scoped parent WHERE parent.id = child.parent_id)
    UNION ALL
    SELECT id, root_id, depth + 1 FROM reached JOIN scoped ON parent_id = task_id
)
SELECT * FROM reached
