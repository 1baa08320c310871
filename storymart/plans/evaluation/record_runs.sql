-- The history of all runs.
SELECT row_number() OVER (ORDER BY run_id DESC)::INT AS rank_no, run_id, min(called_at) AS created_at,
       list_sort(list(DISTINCT model_id)) AS model_ids, count(DISTINCT group_id)::INT AS sample_size,
       count(DISTINCT (model_id, group_id)) FILTER (vector_1 IS NOT NULL AND vector_2 IS NOT NULL) AS n_items,
       9 * count(DISTINCT model_id) AS n_metrics
FROM embedding_trial
GROUP BY run_id
