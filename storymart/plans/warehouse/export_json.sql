-- The group table returns from JSON unchanged.
-- uses: group_table
-- omits: created_at, updated_at
SELECT * FROM group_table
