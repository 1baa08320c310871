-- The final outcome of every search.
WITH counted AS (
    SELECT s.search_id, searched_at, coalesce(len(suggestions), 0)::INT AS n_shown, event_kind,
           if(rank_no BETWEEN 1 AND n_shown, rank_no, NULL) AS place
    FROM search_log s
    LEFT JOIN search_feedback f
           ON f.search_id = s.search_id AND event_at BETWEEN searched_at AND searched_at + INTERVAL 24 HOURS
)
SELECT search_id, searched_at, n_shown,
       count(DISTINCT place) FILTER (event_kind = 'click')::INT AS n_clicked,
       count(DISTINCT place) FILTER (event_kind = 'useful')::INT AS n_useful,
       count(DISTINCT place) FILTER (event_kind = 'apply')::INT AS n_applied,
       min(place) FILTER (event_kind = 'useful') AS first_useful_rank,
       bool_or(event_kind = 'no_relevant') IS TRUE AS no_relevant
FROM counted
GROUP BY search_id, searched_at, n_shown
