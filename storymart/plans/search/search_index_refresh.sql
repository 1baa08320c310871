-- What a fresh index of the incrementally loaded warehouse holds for each group.
-- uses: warehouse_load_restart
WITH counts AS (
    SELECT group_id, lower(term) AS word, count(*) AS tf
    FROM (
        SELECT group_id, unnest(regexp_extract_all(regexp_replace(description_clean, '&(nbsp|#160);', ' ', 'gi'),
            '[\p{L}\p{Nd}]+')) AS term
        FROM warehouse_load_restart
    )
    GROUP BY ALL
), stored_groups AS (
    SELECT group_id, bool_or(rebuilt) AS refreshed,
           2 + (bool_or(group_id IN (node_id, parent_id) AND description_clean != '') IS TRUE)::INT AS n_vectors
    FROM warehouse_load_restart
    GROUP BY group_id
), weights AS (
    SELECT word, greatest(ln(((SELECT count(*) FROM stored_groups) - count(*) + 0.5) / (count(*) + 0.5)), 0) AS idf
    FROM counts
    GROUP BY word
)
SELECT group_id, refreshed, coalesce(sum(tf), 0)::BIGINT AS n_terms, count(word) AS n_distinct_terms,
       coalesce(sum(idf), 0) AS idf_sum, n_vectors
FROM stored_groups
LEFT JOIN counts USING (group_id)
LEFT JOIN weights USING (word)
GROUP BY ALL
