-- Every occurrence of a term in a node's description.
-- uses: node_table
SELECT group_id, node_id,
       lower(unnest(regexp_extract_all(regexp_replace(description_clean, '&(nbsp|#160);', ' ', 'gi'),
           '[\p{L}\p{Nd}]+'))) AS term
FROM node_table
