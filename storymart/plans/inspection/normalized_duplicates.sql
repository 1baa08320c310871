-- Customers whose name and email agree apart from accents, case and spacing.
SELECT trim(regexp_replace(lower(strip_accents(name)), '[[:space:]]+', ' ', 'g'), ' ') AS name_key,
       trim(regexp_replace(lower(strip_accents(email)), '[[:space:]]+', ' ', 'g'), ' ') AS email_key,
       count(*) AS n, count(DISTINCT (name, email)) AS n_spellings, min(id, 5) AS sample_ids
FROM res_partner
GROUP BY name_key, email_key
HAVING n > 1
