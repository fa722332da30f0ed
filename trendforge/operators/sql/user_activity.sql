SELECT actor_login AS username, count(*) AS total_events,
       count(DISTINCT repo_name) AS repos_contributed,
       count(DISTINCT "language") AS languages_used,
       count(DISTINCT event_year) AS years_active,
       max(stars) AS max_repo_stars
FROM clean_events
GROUP BY actor_login
ORDER BY total_events DESC, username ASC NULLS LAST
LIMIT 5000
