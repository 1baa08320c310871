-- The statistics of every term.
-- uses: node_terms
SELECT term, count(DISTINCT group_id) AS n_groups, count(*) AS n_occurrences,
       greatest(ln(((SELECT count(DISTINCT group_id) FROM node_table) - n_groups + 0.5) / (n_groups + 0.5)), 0) AS idf
FROM node_terms
GROUP BY term
