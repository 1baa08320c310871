-- The stream ends with the suggestions of the batch search.
-- uses: hybrid_ticket_search
SELECT * FROM hybrid_ticket_search
