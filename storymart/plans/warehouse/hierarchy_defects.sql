-- False roots, and tasks caught by a cycle, from every such task's full set of ancestors.
-- uses: task_hierarchy
WITH RECURSIVE caught AS (
    SELECT id, parent_id FROM project_task
    WHERE create_date >= TIMESTAMP '2024-10-02' AND id NOT IN (SELECT task_id FROM task_hierarchy)
), ancestry AS (
    SELECT id, parent_id AS ancestor FROM caught
    UNION
    SELECT a.id, c.parent_id FROM ancestry a JOIN caught c ON c.id = a.ancestor
)
SELECT task_id, parent_id,
       if(parent_id IN (SELECT id FROM project_task), 'parent_out_of_scope', 'missing_parent') AS defect,
       NULL::BIGINT AS cycle_id
FROM task_hierarchy
JOIN project_task ON id = task_id
WHERE depth = 0 AND parent_id IS NOT NULL
UNION ALL
SELECT id, parent_id, if(bool_or(ancestor = id), 'on_cycle', 'below_cycle'), min(ancestor)
FROM caught
JOIN ancestry USING (id)
WHERE ancestor IN (SELECT id FROM ancestry WHERE ancestor = id)
GROUP BY id, parent_id
