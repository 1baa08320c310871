-- Per model, the external ids whose record is gone.
WITH judged AS (
    SELECT model, res_id, model IN ('project.task', 'ir.model') AS checked,
           if(model = 'ir.model', res_id NOT IN (SELECT id FROM ir_model),
              res_id NOT IN (SELECT id FROM project_task)) AS gone
    FROM ir_model_data
)
SELECT model, checked, count(*) AS n_rows, n_rows - count(res_id) AS n_null,
       if(checked, count(res_id) FILTER (gone), NULL) AS n_orphans,
       if(checked, count(DISTINCT res_id) FILTER (gone), NULL) AS n_bad_values
FROM judged
GROUP BY model, checked
