SELECT "language", total_repos, total_stars, total_forks,
       CAST(CAST((2 * CAST(sum_topics AS HUGEINT) * 100 + n_topics) // (2 * nullif(n_topics, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_topics,
       total_events,
       CAST(CAST((2 * CAST(total_stars AS HUGEINT) * 100 + n_stars) // (2 * nullif(n_stars, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_stars_per_repo,
       CAST(CAST((2 * CAST(total_forks AS HUGEINT) * 100 + n_forks) // (2 * nullif(n_forks, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_forks_per_repo
FROM (
    SELECT "language", count(*) AS total_repos,
           CAST(sum(max_stars) AS BIGINT) AS total_stars, CAST(sum(max_forks) AS BIGINT) AS total_forks,
           sum(max_topics) AS sum_topics, count(max_topics) AS n_topics,
           CAST(sum(total_events) AS BIGINT) AS total_events,
           count(max_stars) AS n_stars, count(max_forks) AS n_forks
    FROM (
        SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks,
               max(len(topics)) AS max_topics, count(*) AS total_events
        FROM clean_events
        GROUP BY repo_name, "language"
    )
    GROUP BY "language"
)
