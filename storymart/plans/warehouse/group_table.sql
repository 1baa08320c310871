-- The group rows. The mean progress is rounded in whole numbers, since dividing decimals gives a double here.
-- uses: group_members, group_partner
-- omits: created_at, updated_at
WITH totals AS (
    SELECT group_id, min(project_id) AS project_id, any_value(root_id) AS root_id, count(*)::INT AS node_count,
           max(depth) AS max_depth, min(create_date) AS min_create_date, max(write_date) AS max_write_date,
           round(sum(coalesce(COLUMNS('(.*_hours.*)'), 0)::VARCHAR::DECIMAL(38, 20)), 2)::DECIMAL(12, 2) AS "sum_\1",
           sum((coalesce(progress, 0)::VARCHAR::DECIMAL(26, 12) * 1000000000000)::HUGEINT) AS progress_units,
           greatest(count(progress), 1)::HUGEINT * 10000000000 AS units_per_cent,
           count(*) FILTER (state = '1_done')::INT AS done_nodes,
           count(*) FILTER (state = '01_in_progress')::INT AS in_progress_nodes,
           count(*) FILTER (state = '1_canceled')::INT AS canceled_nodes,
           list_sort(list_distinct(list(COLUMNS('^(helpdesk_ticket|sale_order|sale_line|owner_user)_id$'))))
               AS "\1_ids",
           list_sort(list_distinct(flatten(list(assignee_user_ids)))) AS assignee_user_ids
    FROM group_members
    GROUP BY group_id
)
SELECT totals.* EXCLUDE (progress_units, units_per_cent), partner_id, false AS is_deleted,
       (sign(progress_units) * least((2 * abs(progress_units) + units_per_cent) // (2 * units_per_cent), 99999)::INT
        * 0.01)::DECIMAL(5, 2) AS avg_progress
FROM totals
JOIN group_partner USING (group_id)
