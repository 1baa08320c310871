-- Each task's latest version, unless that is a delete.
WITH latest AS (
    SELECT * FROM (SELECT * FROM project_task UNION ALL BY NAME SELECT * FROM project_task_change)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (change_id, change_kind, received_at), change_id AS last_change_id
FROM latest
WHERE change_kind IS DISTINCT FROM 'delete'
