-- Each ticket's distinct terms whose idf is above 0.
-- uses: lexical_index
SELECT DISTINCT ticket_id, term, idf
FROM (SELECT id AS ticket_id, lower(unnest(regexp_extract_all(ticket_text, '[\p{L}\p{Nd}]+'))) AS term
      FROM helpdesk_ticket)
JOIN lexical_index USING (term)
WHERE idf > 0
