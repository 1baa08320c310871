-- Cleaned text and flags of every description.
WITH texts AS (
    SELECT id, coalesce(description, '') AS raw, regexp_replace(raw, '<[^>]+>', ' ', 'g') AS untagged,
           translate(untagged, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           trim(replace(replace(lowered, '&nbsp;', ' '), '&#160;', ' '), ' ') AS plain,
           regexp_extract_all(plain, '[\p{L}\p{Nd}_]+') AS words
    FROM project_task
)
SELECT id, trim(untagged, ' ') AS description_clean, length(plain)::INT AS plain_len, trim(raw, ' ') = '' AS is_empty,
       raw != '' AND plain = '' AS is_html_only, regexp_matches(plain, 'feature[[:space:]]*:') AS has_feature,
       regexp_matches(plain, 'scenario[[:space:]]*:') AS has_scenario,
       list_has_all(words, ['given', 'when', 'then']) OR list_has_all(words, ['dado', 'cuando', 'entonces']) AS has_gwt
FROM texts
