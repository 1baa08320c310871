-- Each item's best pair.
-- uses: item_pairs
SELECT * FROM item_pairs
QUALIFY row_number() OVER (PARTITION BY run_id, model_id, group_id ORDER BY round(cosine, 9) DESC, neighbour_id) = 1
