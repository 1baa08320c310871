-- Each group's partners in order of precedence, of which the first is chosen.
-- uses: group_members
WITH votes AS (
    SELECT group_id, partner_id, count(partner_id) AS n, bool_or(hu_id = group_id) AS of_anchor
    FROM group_members
    GROUP BY ALL
)
SELECT group_id, partner_id,
       CASE WHEN n = 0 THEN 'none' WHEN of_anchor THEN 'anchor' ELSE 'most_frequent' END AS partner_source,
       count(partner_id) OVER (PARTITION BY group_id) AS n_partners, n AS n_agreeing
FROM votes
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY n = 0, of_anchor DESC, n DESC, partner_id) = 1
