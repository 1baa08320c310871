-- The nine metrics in long form.
-- uses: item_stats, pairwise_cosine_stats
WITH wide AS (
    SELECT run_id, model_id, avg(latency_ms) AS avg_latency_ms,
           list_sort(list(latency_ms))[(95 * count(*) + 99) // 100] AS p95_latency_ms,
           avg(l2_norm) AS avg_l2_norm, stddev_pop(l2_norm) AS std_l2_norm,
           avg(self_consistency_cosine) AS avg_self_consistency_cosine,
           min(self_consistency_cosine) AS min_self_consistency_cosine,
           avg_pairwise_cosine, std_pairwise_cosine, h.hit_at_1 AS nn_project_hit_at_1
    FROM hit_at_1 h
    JOIN pairwise_cosine_stats USING (run_id, model_id)
    LEFT JOIN item_stats USING (run_id, model_id)
    GROUP BY ALL
)
SELECT run_id, model_id, metric_name, coalesce(measured, 0) AS metric_value
FROM wide UNPIVOT INCLUDE NULLS (measured FOR metric_name IN (COLUMNS(* EXCLUDE (run_id, model_id))))
