-- Stored and fresh nodes compared cell by cell, each cell as JSON.
-- uses: warehouse_load_restart, current_node_table
WITH paired AS (
    SELECT node_id, fresh.group_id, kept.write_date AS stored_write_date, fresh.write_date AS source_write_date,
           to_json(kept) AS stored_row, to_json(fresh) AS fresh_row
    FROM warehouse_load_restart kept
    JOIN current_node_table fresh USING (node_id)
)
SELECT * EXCLUDE (stored_row, fresh_row),
       list_sort([name FOR name IN json_keys(fresh_row)
                  IF (stored_row ->> name) IS DISTINCT FROM (fresh_row ->> name)]) AS changed_columns
FROM paired
WHERE len(changed_columns) > 0
