-- The cosine of every ticket with every stored vector, and whether the vector passes the ticket's filters.
WITH tickets AS (
    SELECT *, embedding::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm FROM helpdesk_ticket
    WHERE embedding IS NOT NULL
), vectors AS (
    SELECT *, embedding::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm FROM group_vector
)
SELECT t.id AS ticket_id, embedding_type, group_id,
       coalesce(list_dot_product(t.v, g.v) / nullif(t.norm * g.norm, 0), 0) AS cosine,
       (t.project_id IS NULL OR t.project_id = g.project_id)
           AND (t.partner_id IS NULL OR t.partner_id = g.partner_id) AS passes
FROM tickets t, vectors g
