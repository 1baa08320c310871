-- The node rows. Doubles go through text so that their shortest decimal form is what gets rounded.
-- uses: group_members, text_flags
-- omits: created_at, updated_at
SELECT hu_id AS node_id, group_id, hu_parent_id AS parent_id, project_id, partner_id, depth, state, active, priority,
       owner_user_id, assignee_user_ids,
       coalesce(allocated_hours, 0)::VARCHAR::DECIMAL(12, 2) AS allocated_hours,
       coalesce(effective_hours, 0)::VARCHAR::DECIMAL(12, 2) AS effective_hours,
       coalesce(remaining_hours, 0)::VARCHAR::DECIMAL(12, 2) AS remaining_hours,
       coalesce(total_hours_spent, 0)::VARCHAR::DECIMAL(12, 2) AS total_hours_spent,
       greatest(-999.99, least(999.99, coalesce(progress, 0)))::VARCHAR::DECIMAL(5, 2) AS progress,
       helpdesk_ticket_id, sale_order_id, sale_line_id, create_date, write_date, description_raw, description_clean,
       is_container, is_functional, m.has_feature, m.has_scenario, m.has_gwt, false AS is_deleted
FROM group_members m
JOIN text_flags ON id = hu_id
