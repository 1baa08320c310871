-- Spreads ids along shared values until nothing new is reached.
WITH RECURSIVE held AS (
    SELECT id, unnest(['vat', 'email']) AS kind,
           translate(trim(unnest([vat, email]), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS value
    FROM res_partner
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, value) AS other FROM held WHERE value != ''
), reach AS (
    SELECT id, id AS origin FROM res_partner
    UNION
    SELECT other, origin
    FROM reach
    JOIN (SELECT id, other FROM spokes UNION SELECT other, id FROM spokes) USING (id)
    WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reach GROUP BY id
