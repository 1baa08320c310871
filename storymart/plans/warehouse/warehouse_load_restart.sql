-- The dump's nodes, with those of affected groups taken from the current tasks instead.
-- uses: affected_groups, node_table, current_node_table
-- omits: created_at, updated_at
SELECT *, false AS rebuilt FROM node_table ANTI JOIN affected_groups USING (group_id)
UNION ALL
SELECT *, true FROM current_node_table SEMI JOIN affected_groups USING (group_id)
