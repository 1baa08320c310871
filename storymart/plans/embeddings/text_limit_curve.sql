-- The composed texts and the end of each description in them, against every limit.
-- uses: full_text, solution_text, description_text
WITH limits AS (
    SELECT embedding_type, (256 << doublings)::INT AS limit_chars
    FROM range(8) AS steps (doublings), (SELECT unnest(['full', 'solution', 'hu_description']) AS embedding_type)
), texts AS (
    SELECT 'full' AS kind, length(body) AS n FROM full_text
    UNION ALL SELECT 'solution', length(body) FROM solution_text
    UNION ALL SELECT 'hu_description', length(embedding_text) FROM description_text
), pieces AS (
    SELECT kind, state,
           sum(length(description_clean) + 1) OVER (
               PARTITION BY kind, group_id
               ORDER BY kind = 'solution' AND state IS DISTINCT FROM '1_done', depth, create_date, node_id
           ) - 1 AS last_char
    FROM node_table
    JOIN description_text USING (group_id), (SELECT DISTINCT embedding_type AS kind FROM limits)
    WHERE description_clean != '' AND (kind != 'hu_description' OR node_id = group_id
        OR parent_id = group_id AND description_source = 'anchor_plus_children')
)
SELECT * FROM limits, LATERAL (
    SELECT count(*) AS n_texts, count(*) FILTER (n > limit_chars) AS n_over, coalesce(sum(n), 0)::BIGINT AS n_chars,
           coalesce(sum(greatest(n - limit_chars, 0)), 0)::BIGINT AS chars_lost
    FROM texts WHERE kind = embedding_type
), LATERAL (
    SELECT count(*) AS n_tasks_cut, count(*) FILTER (state = '1_done') AS n_done_cut
    FROM pieces WHERE kind = embedding_type AND last_char > limit_chars
)
