-- The users linked to each task.
SELECT task_id, list(user_id ORDER BY user_id NULLS LAST) AS assignee_user_ids,
       list_sort(list_distinct(list(user_id))) AS distinct_assignee_ids
FROM project_task_user_rel
GROUP BY task_id
