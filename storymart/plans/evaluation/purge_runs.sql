-- What is left of each run after those older than two weeks are purged.
-- uses: record_runs
SELECT run_id, created_at, created_at + INTERVAL 14 DAYS < max(created_at) OVER () AS purged,
       if(purged, 0, 1)::BIGINT AS headers_left, if(purged, 0, n_items) AS items_left,
       if(purged, 0, n_metrics) AS metrics_left
FROM record_runs
