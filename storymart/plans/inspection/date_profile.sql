-- A summary and the latest sixty periods of task creation, for each unit.
WITH units AS (
    SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS bucket_unit
), periods AS (
    SELECT bucket_unit, date_trunc(bucket_unit, create_date)::TIMESTAMP AS bucket_start, count(*) AS n
    FROM units, project_task
    WHERE create_date IS NOT NULL
    GROUP BY ALL
)
SELECT bucket_unit, row_number() OVER (PARTITION BY bucket_unit ORDER BY bucket_start DESC)::INT AS rank_no,
       'bucket' AS kind, bucket_start, n, NULL::TIMESTAMP AS first_at, NULL::TIMESTAMP AS last_at,
       NULL::BIGINT AS n_null
FROM periods
QUALIFY rank_no <= 60
UNION ALL
SELECT bucket_unit, 0, 'summary', NULL, whole.*
FROM units, (SELECT count(*), min(create_date), max(create_date), count(*) - count(create_date) FROM project_task) whole
