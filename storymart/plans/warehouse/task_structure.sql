-- Walks down from the anchors until the next story begins.
-- uses: task_hierarchy, text_flags
WITH RECURSIVE classified AS (
    SELECT h.*, parent_id, has_feature, has_scenario, has_gwt, has_feature OR has_scenario OR has_gwt AS is_functional
    FROM task_hierarchy h
    JOIN text_flags f ON f.id = task_id
    JOIN project_task t ON t.id = task_id
), anchored AS (
    SELECT task_id, task_id AS anchor_task_id FROM classified WHERE is_functional OR depth = 0
    UNION ALL
    SELECT c.task_id, anchor_task_id FROM anchored a JOIN classified c ON c.parent_id = a.task_id
    WHERE NOT is_functional
)
SELECT task_id, anchor_task_id, root_id, depth,
       NOT is_functional AND EXISTS (SELECT 1 FROM classified child WHERE child.parent_id = c.task_id) AS is_container,
       is_functional, has_feature, has_scenario, has_gwt
FROM classified c
JOIN anchored USING (task_id)
