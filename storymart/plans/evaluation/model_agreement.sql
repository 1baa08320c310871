-- Agreement of the neighbours under each pair of a run's models.
-- uses: nearest_neighbour
WITH models AS (
    SELECT DISTINCT run_id, model_id FROM embedding_trial
), model_pairs AS (
    SELECT run_id, a.model_id AS model_a, b.model_id AS model_b
    FROM models a JOIN models b USING (run_id)
    WHERE a.model_id < b.model_id
), picks AS (
    SELECT run_id, a.model_id AS model_a, b.model_id AS model_b, a.neighbour_id = b.neighbour_id AS same
    FROM nearest_neighbour a JOIN nearest_neighbour b USING (run_id, group_id)
)
SELECT run_id, model_a, model_b, count(same) AS n_common, count(*) FILTER (same) AS n_same, avg(same::INT) AS agreement
FROM model_pairs
LEFT JOIN picks USING (run_id, model_a, model_b)
GROUP BY ALL
