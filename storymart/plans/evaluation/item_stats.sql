-- The measures of every answered trial.
-- uses: answered_trials
WITH ordinals AS (
    SELECT DISTINCT run_id, group_id, dense_rank() OVER (PARTITION BY run_id ORDER BY group_id)::INT AS ordinal
    FROM embedding_trial
)
SELECT run_id, model_id, group_id, ordinal, project_id, partner_id, length(embedding_text)::INT AS text_char_len,
       len(regexp_extract_all(embedding_text, '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+'))::INT AS text_word_len,
       len(v1)::INT AS embedding_dim, (latency_1_ms + latency_2_ms) / 2 AS latency_ms, length_1 AS l2_norm,
       coalesce(list_dot_product(v1, v2) / nullif(length_1 * length_2, 0), 0) AS self_consistency_cosine
FROM answered_trials
JOIN ordinals USING (run_id, group_id)
