-- The dump's groups, with the affected ones taken from the current tasks instead.
-- uses: affected_groups, group_table, current_group_table
-- omits: created_at, updated_at
SELECT *, false AS rebuilt FROM group_table ANTI JOIN affected_groups USING (group_id)
UNION ALL
SELECT *, true FROM current_group_table SEMI JOIN affected_groups USING (group_id)
