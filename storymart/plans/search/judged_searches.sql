-- Each distinct search with the distinct shown ranks that were clicked, useful and applied.
WITH events AS (
    SELECT search_id, list(DISTINCT {'kind': event_kind, 'place': rank_no}) AS events
    FROM search_feedback GROUP BY search_id
)
SELECT s.*, coalesce(len(suggestions), 0) AS n_shown,
       [e FOR e IN coalesce(events, []) IF e.place BETWEEN 1 AND n_shown] AS valid,
       [e.place FOR e IN valid IF e.kind = 'click'] AS clicked,
       [e.place FOR e IN valid IF e.kind = 'useful'] AS useful,
       [e.place FOR e IN valid IF e.kind = 'apply'] AS applied,
       list_contains([e.kind FOR e IN events], 'no_relevant') IS TRUE AS no_relevant,
       list_contains([g.same_project FOR g IN suggestions], true) IS TRUE AS project_covered,
       list_contains([g.same_partner FOR g IN suggestions], true) IS TRUE AS partner_covered
FROM (SELECT DISTINCT * FROM search_log) s
LEFT JOIN events USING (search_id)
