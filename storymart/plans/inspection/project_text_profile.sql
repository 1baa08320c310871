-- Counts of the flags and the distribution of lengths per project, over the tasks in scope.
-- uses: text_flags
SELECT project_id,
       count(*) AS n_total, count_if(description IS NULL)::BIGINT AS n_null,
       count_if(is_empty)::BIGINT - n_null AS n_empty, count_if(is_html_only)::BIGINT AS n_html_only,
       count_if(COLUMNS('(has_.*)'))::BIGINT AS "n_\1", min(plain_len) AS plain_len_min,
       (((200 * sum(plain_len) + n_total) // (2 * n_total))::BIGINT * 0.01)::DECIMAL(12, 2) AS plain_len_avg,
       quantile_cont(plain_len, 0.5) AS plain_len_p50, quantile_cont(plain_len, 0.95) AS plain_len_p95,
       max(plain_len) AS plain_len_max
FROM text_flags
JOIN project_task USING (id)
WHERE create_date >= TIMESTAMP '2024-10-02'
GROUP BY project_id
