-- Every repeated assignee link.
-- omits: row_locators
SELECT task_id, user_id, count(*) AS n, least(n, 5)::INT AS n_locators
FROM project_task_user_rel
GROUP BY task_id, user_id
HAVING n > 1
