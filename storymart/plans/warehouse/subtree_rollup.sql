-- Totals over every pair of a node and one of its descendants.
-- uses: node_table
WITH RECURSIVE beneath AS (
    SELECT node_id AS top, node_id, 0 AS steps FROM node_table
    UNION ALL
    SELECT top, n.node_id, steps + 1 FROM beneath b JOIN node_table n ON n.parent_id = b.node_id
)
SELECT top AS node_id, count(*) AS n_nodes, count(*) FILTER (is_functional) AS n_functional,
       count(*) FILTER (state = '1_done') AS done_nodes, max(steps) AS height,
       sum(allocated_hours)::DECIMAL(18, 2) AS allocated_hours, sum(effective_hours)::DECIMAL(18, 2) AS effective_hours
FROM beneath
JOIN node_table USING (node_id)
GROUP BY top
