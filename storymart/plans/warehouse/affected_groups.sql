-- The groups of edited tasks, and of structure rows found on one side only.
-- uses: task_structure, task_change_merge, current_task_structure
WITH moved AS (
    (SELECT * FROM task_structure EXCEPT SELECT * FROM current_task_structure)
    UNION ALL
    (SELECT * FROM current_task_structure EXCEPT SELECT * FROM task_structure)
), reasons AS (
    SELECT anchor_task_id AS group_id, false AS edited FROM moved
    UNION ALL
    SELECT anchor_task_id, true
    FROM current_task_structure
    JOIN task_change_merge ON id = task_id
    WHERE write_date > (SELECT coalesce(max(write_date), TIMESTAMP '1900-01-01') FROM project_task
                        WHERE create_date >= TIMESTAMP '2024-10-02')
)
SELECT group_id, bool_or(edited) AS by_write_date, bool_or(NOT edited) AS by_structure,
       group_id IN (SELECT anchor_task_id FROM current_task_structure) AS still_exists
FROM reasons
GROUP BY group_id
