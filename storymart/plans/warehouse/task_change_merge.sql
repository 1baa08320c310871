-- The current tasks.
-- uses: stream_task_upserts
SELECT * EXCLUDE (last_change_id) FROM stream_task_upserts
