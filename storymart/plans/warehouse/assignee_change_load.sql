-- Each group's users under the current links. It is rebuilt if any member's links differ from the dump's.
-- uses: node_table
WITH current_links AS (
    SELECT * FROM project_task_user_rel l
    WHERE NOT EXISTS (
        SELECT 1 FROM assignee_change c WHERE c.task_id = l.task_id AND c.user_id IS NOT DISTINCT FROM l.user_id)
    UNION ALL
    SELECT task_id, user_id FROM assignee_change
    QUALIFY row_number() OVER (PARTITION BY task_id, user_id ORDER BY change_id DESC) = 1 AND change_kind = 'upsert'
), lists AS (
    SELECT task_id AS node_id, list(user_id ORDER BY user_id NULLS LAST) AS users FROM current_links GROUP BY task_id
)
SELECT group_id, list_sort(list_distinct(flatten(list(coalesce(users, []))))) AS assignee_user_ids,
       bool_or(users IS DISTINCT FROM node_table.assignee_user_ids) AS rebuilt
FROM node_table
LEFT JOIN lists USING (node_id)
GROUP BY group_id
