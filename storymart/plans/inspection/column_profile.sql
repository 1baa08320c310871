-- A summary and the ten commonest values of three task columns.
WITH cells AS (
    SELECT unnest(['state', 'stage_id', 'partner_id']) AS column_name,
           unnest([state, stage_id::VARCHAR, partner_id::VARCHAR]) AS value_text, id
    FROM project_task
), summaries AS (
    SELECT column_name, count(id) AS total, total - count(value_text) AS n_null,
           count(DISTINCT value_text) AS n_distinct
    FROM (VALUES ('state'), ('stage_id'), ('partner_id')) profiled(column_name)
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text)::INT AS rank_no,
       'top' AS kind, value_text, count(*) AS n, ((20000 * n + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct,
       NULL::BIGINT AS n_null, NULL::BIGINT AS n_distinct
FROM cells
JOIN summaries USING (column_name)
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text, total
QUALIFY rank_no <= 10
UNION ALL
SELECT column_name, 0, 'summary', NULL, total, NULL, n_null, n_distinct FROM summaries
