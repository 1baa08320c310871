-- Each model once per registration, with its table's size.
-- uses: table_census
-- omits: total_size
WITH registrations AS (
    SELECT res_id, known.name AS module, state AS module_state
    FROM ir_model_data
    LEFT JOIN ir_module_module known ON known.name = module
    WHERE model = 'ir.model'
), labels AS (
    SELECT id, model, try_cast(name AS JSON) AS texts FROM ir_model
)
SELECT row_number() OVER (ORDER BY est_rows DESC NULLS LAST, model, module NULLS LAST)::INT AS rank_no, model,
       coalesce(texts ->> 'es_ES', texts ->> 'en_US') AS label, module, module_state, table_name, est_rows
FROM labels
LEFT JOIN registrations ON res_id = id
LEFT JOIN (SELECT table_name, est_rows FROM table_census) ON table_name = replace(model, '.', '_')
QUALIFY rank_no <= 50
