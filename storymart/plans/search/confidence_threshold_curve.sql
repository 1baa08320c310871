-- Every search under every threshold.
-- uses: judged_searches
WITH cut AS (
    SELECT threshold_pct::INT AS threshold_pct, search_id, useful,
           [place::INT FOR place IN range(1, n_shown + 1)
               IF suggestions[place].confidence >= threshold_pct / 100] AS kept
    FROM range(0, 100, 5) thresholds(threshold_pct)
    LEFT JOIN judged_searches ON true
)
SELECT threshold_pct, coalesce(sum(len(kept)), 0)::BIGINT AS n_kept,
       coalesce(sum(len(list_intersect(kept, useful))), 0)::BIGINT AS n_useful_kept,
       n_useful_kept / nullif(n_kept, 0) AS useful_share, n_useful_kept / nullif(sum(len(useful)), 0) AS useful_recall,
       avg((len(kept) > 0)::INT) AS answered_share
FROM cut
GROUP BY threshold_pct
