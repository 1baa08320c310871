-- Three inputs for each group of the incrementally loaded warehouse.
-- uses: warehouse_incremental_load
-- omits: embedding_text, embedded_at
SELECT group_id, unnest(['full', 'solution', 'hu_description']) AS embedding_type, project_id, partner_id,
       max_write_date, rebuilt AS refreshed
FROM warehouse_incremental_load
