SELECT repo_name, max(stars) AS max_stars, max(forks) AS max_forks, count(*) AS total_events
FROM clean_events
GROUP BY repo_name
ORDER BY max_stars DESC NULLS LAST, repo_name ASC
LIMIT 100
