-- The first twenty tasks whose customer does not exist.
-- omits: row_data
SELECT row_number() OVER (ORDER BY partner_id, id)::INT AS rank_no, id, partner_id AS bad_value,
       'res_partner' AS ref_table, 'id' AS ref_column, count(*) OVER () AS n_orphans_total
FROM project_task
WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM res_partner)
QUALIFY rank_no <= 20
