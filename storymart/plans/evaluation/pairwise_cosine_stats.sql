-- Mean and deviation over all unordered pairs.
-- uses: item_pairs, hit_at_1
SELECT run_id, model_id, n_items, count(cosine) AS n_pairs, coalesce(avg(cosine), 0) AS avg_pairwise_cosine,
       coalesce(stddev_pop(cosine), 0) AS std_pairwise_cosine
FROM hit_at_1
LEFT JOIN (SELECT * FROM item_pairs WHERE group_id < neighbour_id) USING (run_id, model_id)
GROUP BY run_id, model_id, n_items
