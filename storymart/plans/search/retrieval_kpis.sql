-- The key figures over all searches.
-- uses: judged_searches
SELECT count(*) AS n_searches, coalesce(sum(n_shown), 0)::BIGINT AS n_suggestions,
       avg(if(list_min(useful) <= 5, 1, 0)) AS useful_at_5,
       avg(if(list_min(useful) <= 5, 1 / list_min(useful), 0)) AS mrr_at_5,
       sum(len(clicked)) / nullif(n_suggestions, 0) AS click_rate,
       sum(len(applied)) / nullif(n_suggestions, 0) AS apply_rate, avg(no_relevant::INT) AS no_relevant_rate,
       list(total_ms ORDER BY total_ms NULLS LAST)[(95 * count(total_ms) + 99) // 100] AS p95_total_ms,
       list(rerank_ms ORDER BY rerank_ms NULLS LAST)[(95 * count(rerank_ms) + 99) // 100] AS p95_rerank_ms,
       avg(project_covered::INT) FILTER (project_id IS NOT NULL) AS project_coverage,
       avg(partner_covered::INT) FILTER (partner_id IS NOT NULL) AS partner_coverage
FROM judged_searches
