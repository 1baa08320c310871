-- The final figures per model and hour.
-- uses: item_stats
SELECT model_id, date_trunc('hour', called_at) AS hour_start, count(*) AS n_trials,
       n_trials - count(ordinal) AS n_failed,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       min(self_consistency_cosine) AS min_consistency
FROM (SELECT DISTINCT run_id, model_id, group_id, called_at FROM embedding_trial)
LEFT JOIN item_stats USING (run_id, model_id, group_id)
GROUP BY model_id, hour_start
