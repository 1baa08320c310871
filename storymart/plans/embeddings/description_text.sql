-- The anchor's description, with its children's if it is poor.
-- uses: group_table, node_table
WITH offspring AS (
    SELECT group_id, string_agg(nullif(description_clean, ''), chr(10) ORDER BY create_date, node_id) AS children
    FROM node_table
    WHERE parent_id = group_id
    GROUP BY group_id
), parts AS (
    SELECT g.group_id, g.project_id, g.partner_id, max_write_date, description_clean AS own, children,
           length(own) < 80 AND children IS NOT NULL AS extended
    FROM group_table g
    JOIN node_table ON node_id = g.group_id
    LEFT JOIN offspring ON offspring.group_id = g.group_id
)
SELECT group_id, project_id, partner_id, max_write_date,
       if(extended, 'anchor_plus_children', 'anchor_only') AS description_source,
       if(extended, concat_ws(chr(10), nullif(own, ''), children), own) AS embedding_text
FROM parts
