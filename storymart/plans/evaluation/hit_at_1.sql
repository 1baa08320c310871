-- How often an item and its neighbour have the same project.
-- uses: nearest_neighbour
WITH verdicts AS (
    SELECT item.run_id, item.model_id, item.group_id, item.project_id = other.project_id AS hit
    FROM answered_trials item
    LEFT JOIN nearest_neighbour n USING (run_id, model_id, group_id)
    LEFT JOIN answered_trials other
           ON other.run_id = n.run_id AND other.model_id = n.model_id AND other.group_id = n.neighbour_id
)
SELECT run_id, model_id, count(group_id) AS n_items, count(hit) AS n_counted, count(*) FILTER (hit) AS n_hits,
       coalesce(avg(hit::INT), 0) AS hit_at_1
FROM (SELECT DISTINCT run_id, model_id FROM embedding_trial)
LEFT JOIN verdicts USING (run_id, model_id)
GROUP BY run_id, model_id
