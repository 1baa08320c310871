-- The stream ends with the groups of a fresh rebuild.
-- uses: current_group_table
-- omits: created_at, updated_at
SELECT * FROM current_group_table
