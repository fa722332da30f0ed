WITH top AS (
SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks, count(*) AS total_events
FROM clean_events
GROUP BY repo_name, "language"
ORDER BY max_stars DESC NULLS LAST, repo_name ASC, "language" ASC
LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY max_stars DESC NULLS LAST, repo_name ASC, "language" ASC) AS INTEGER) AS position, *
FROM top
ORDER BY position
LIMIT 50
