SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks,
       CAST(max(len(topics)) AS INTEGER) AS max_topics, count(*) AS total_events
FROM clean_events
GROUP BY repo_name, "language"
