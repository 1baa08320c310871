-- Four metrics side by side.
-- uses: model_metrics
SELECT run_id, model_id, row_number() OVER (PARTITION BY run_id ORDER BY model_id)::INT AS rank_no,
       metrics['avg_latency_ms'] AS avg_latency_ms, metrics['p95_latency_ms'] AS p95_latency_ms,
       metrics['avg_self_consistency_cosine'] AS consistency, metrics['nn_project_hit_at_1'] AS hit_at_1
FROM (SELECT run_id, model_id, map_from_entries(list((metric_name, metric_value))) AS metrics
      FROM model_metrics GROUP BY run_id, model_id)
