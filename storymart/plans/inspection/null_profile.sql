-- The null share of every task column.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*) IS NULL FROM project_task) ON COLUMNS(*) INTO NAME column_name VALUE is_missing
), shares AS (
    SELECT column_name, count(*) FILTER (is_missing) AS n_null, count(*) AS n_total, n_null / n_total AS null_frac
    FROM cells
    GROUP BY column_name
)
SELECT row_number() OVER (ORDER BY null_frac DESC, column_name)::INT AS rank_no, * FROM shares
