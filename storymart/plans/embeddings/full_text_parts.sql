-- The descriptions that begin within each span of 2,000 characters of a group's body.
-- uses: node_table
WITH placed AS (
    SELECT group_id, description_clean,
           coalesce(sum(length(description_clean) + 1) OVER (
               PARTITION BY group_id ORDER BY depth, create_date, node_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS start
    FROM node_table
    WHERE description_clean != ''
)
SELECT group_id, min(start) AS start_char, count(*)::INT AS n_nodes,
       string_agg(description_clean, chr(10) ORDER BY start) AS text
FROM placed
GROUP BY group_id, start // 2000
