-- The best five descriptions that pass each ticket's filters.
-- uses: ticket_cosines
SELECT ticket_id, row_number() OVER (PARTITION BY ticket_id ORDER BY round(cosine, 9) DESC, group_id)::INT AS rank_no,
       group_id, cosine
FROM ticket_cosines
WHERE embedding_type = 'hu_description' AND passes
QUALIFY rank_no <= 5
