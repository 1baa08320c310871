-- The fifty most repeated tax numbers.
SELECT row_number() OVER (ORDER BY count(*) DESC, vat NULLS LAST)::INT AS rank_no, vat, count(*) AS n,
       min(id, 5) AS sample_ids
FROM res_partner
GROUP BY vat
HAVING n > 1
QUALIFY rank_no <= 50
