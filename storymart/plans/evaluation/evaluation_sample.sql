-- The first ten groups.
-- uses: group_table
-- omits: embedding_text
SELECT row_number() OVER (ORDER BY group_id)::INT AS ordinal, group_id AS hu_group_id, project_id, partner_id
FROM group_table
QUALIFY ordinal <= 10
