-- The violations of each standing rule.
SELECT 'project_task' AS table_name, unnest(['unique', 'not_null', 'check']) AS rule_kind,
       unnest([count(*) - count(DISTINCT id), count(*) - count(create_date),
               count(*) FILTER (abs(progress) > 999.99)]) AS n_violations
FROM project_task
UNION ALL
SELECT 'project_task_user_rel', unnest(['unique', 'not_null', 'foreign_key']),
       unnest([count(*) - count(DISTINCT (task_id, user_id)), count(*) - count(user_id),
               count(*) FILTER (task_id NOT IN (SELECT id FROM project_task))])
FROM project_task_user_rel
UNION ALL
SELECT 'group_vector', unnest(['unique', 'foreign_key', 'check']),
       unnest([count(*) - count(DISTINCT (group_id, embedding_type)),
               count(*) FILTER (group_id NOT IN (SELECT id FROM project_task)),
               count(*) FILTER (embedding_type NOT IN ('full', 'solution', 'hu_description'))])
FROM group_vector
UNION ALL
SELECT 'embedding_trial', unnest(['unique', 'not_null']),
       unnest([count(*) - count(DISTINCT (run_id, model_id, group_id)), count(*) - count(vector_1)])
FROM embedding_trial
