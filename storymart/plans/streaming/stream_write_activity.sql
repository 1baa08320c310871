-- The final counts per day and project.
SELECT write_date::DATE AS write_day, project_id, count(*) AS n_changes, count(*) FILTER (state = '1_done') AS n_done,
       count(*) FILTER (received_at > write_date + INTERVAL 24 HOURS) AS n_late, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM project_task_change WHERE change_kind != 'delete')
GROUP BY write_day, project_id
