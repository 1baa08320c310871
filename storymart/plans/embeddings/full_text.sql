-- Each group's facts and all its descriptions in order.
-- uses: group_table, node_table
-- omits: embedding_text
SELECT g.group_id, g.project_id, g.partner_id, root_id, node_count, max_depth, min_create_date, max_write_date,
       coalesce(string_agg(nullif(description_clean, ''), chr(10) ORDER BY depth, create_date, node_id), '') AS body
FROM group_table g
JOIN node_table USING (group_id)
GROUP BY ALL
