-- The current nodes, and the dump's nodes that are no longer among them.
-- uses: node_table, current_node_table
SELECT node_id, group_id, parent_id, depth, state, write_date, false AS is_deleted, false AS group_deleted
FROM current_node_table
UNION ALL
SELECT node_id, group_id, parent_id, depth, state, write_date, true,
       group_id NOT IN (SELECT group_id FROM current_node_table)
FROM node_table
ANTI JOIN current_node_table USING (node_id)
