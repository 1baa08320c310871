-- Every ordered pair of different items of one run and model, with its cosine.
-- uses: answered_trials
SELECT run_id, model_id, a.group_id, b.group_id AS neighbour_id,
       coalesce(list_dot_product(a.v1, b.v1) / nullif(a.length_1 * b.length_1, 0), 0) AS cosine
FROM answered_trials a
JOIN answered_trials b USING (run_id, model_id)
WHERE a.group_id != b.group_id
