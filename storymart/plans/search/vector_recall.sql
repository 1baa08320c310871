-- The best hundred per ticket and type.
-- uses: ticket_cosines
SELECT ticket_id, embedding_type,
       row_number() OVER (PARTITION BY ticket_id, embedding_type ORDER BY round(cosine, 9) DESC, group_id)::INT
           AS rank_no,
       group_id, cosine
FROM ticket_cosines
WHERE embedding_type IN ('full', 'solution')
QUALIFY rank_no <= 100
