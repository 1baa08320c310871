-- The first ten tasks whose parent does not exist.
-- omits: row_data
SELECT row_number() OVER (ORDER BY parent_id, id)::INT AS rank_no, id, parent_id AS bad_value,
       count(*) OVER () AS n_orphans_total
FROM project_task
WHERE parent_id NOT IN (SELECT id FROM project_task)
QUALIFY rank_no <= 10
