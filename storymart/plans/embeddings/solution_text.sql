-- Each group's state counts and all its descriptions, finished tasks first.
-- uses: group_table, node_table
-- omits: embedding_text
SELECT g.group_id, g.project_id, g.partner_id, done_nodes, in_progress_nodes, canceled_nodes, max_write_date,
       coalesce(string_agg(nullif(description_clean, ''), chr(10)
                           ORDER BY state IS DISTINCT FROM '1_done', depth, create_date, node_id), '') AS body
FROM group_table g
JOIN node_table USING (group_id)
GROUP BY ALL
