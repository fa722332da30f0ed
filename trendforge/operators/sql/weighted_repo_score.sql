SELECT repo_name, "language", max_stars, max_forks, max_open_issues,
       CAST(0.4 AS DOUBLE) * CAST(coalesce(max_stars, 0) AS DOUBLE)
         + CAST(0.3 AS DOUBLE) * CAST(coalesce(max_forks, 0) AS DOUBLE)
         + CAST(0.3 AS DOUBLE) * CAST(coalesce(max_open_issues, 0) AS DOUBLE) AS score
FROM (
    SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks,
           max(open_issues) AS max_open_issues
    FROM clean_events
    GROUP BY repo_name, "language"
)
