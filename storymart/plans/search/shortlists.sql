-- Each ticket's twelve best candidates that are still groups.
-- uses: rank_fusion, group_table
SELECT ticket_id, group_id, rank_no AS fused_rank, (t.project_id = g.project_id) IS TRUE AS same_project,
       (t.partner_id = g.partner_id) IS TRUE AS same_partner, score AS fused_score
FROM rank_fusion
JOIN group_table g USING (group_id)
JOIN helpdesk_ticket t ON t.id = ticket_id
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY rank_no) <= 12
