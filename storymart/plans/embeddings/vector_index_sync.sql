-- The status of every expected or stored vector.
-- uses: group_table
WITH expected AS (
    SELECT group_id, unnest(['full', 'solution', 'hu_description']) AS embedding_type, max_write_date, node_count
    FROM group_table
)
SELECT group_id, embedding_type,
       CASE WHEN node_count IS NULL THEN 'orphan' WHEN embedded_at IS NULL THEN 'missing'
            WHEN max_write_date > embedded_at THEN 'stale' ELSE 'fresh' END AS status,
       max_write_date, embedded_at
FROM expected
FULL JOIN group_vector USING (group_id, embedding_type)
