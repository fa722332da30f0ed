SELECT repo_name, "language", total_events, distinct_event_types, years_active, max_stars,
       total_events * distinct_event_types * years_active AS activity_score
FROM (
    SELECT repo_name, "language", count(*) AS total_events,
           count(DISTINCT event_type) AS distinct_event_types,
           count(DISTINCT event_year) AS years_active,
           max(stars) AS max_stars
    FROM clean_events
    GROUP BY repo_name, "language"
)
ORDER BY activity_score DESC, repo_name ASC, "language" ASC
LIMIT 100
