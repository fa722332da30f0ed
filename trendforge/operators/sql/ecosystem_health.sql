WITH metrics AS (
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

),
maxima AS (
    SELECT max(total_repos) AS m_repos, max(total_stars) AS m_stars, max(total_forks) AS m_forks,
           max(total_events) AS m_events, max(avg_topics) AS m_topics
    FROM metrics
)
SELECT metrics.*,
       CAST(round(CAST(CAST(
             CASE WHEN m_repos > 0 AND total_repos IS NOT NULL THEN CAST(20.0 AS DOUBLE) * CAST(total_repos AS DOUBLE) / CAST(m_repos AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END
           + CASE WHEN m_stars > 0 AND total_stars IS NOT NULL THEN CAST(20.0 AS DOUBLE) * CAST(total_stars AS DOUBLE) / CAST(m_stars AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END
           + CASE WHEN m_forks > 0 AND total_forks IS NOT NULL THEN CAST(20.0 AS DOUBLE) * CAST(total_forks AS DOUBLE) / CAST(m_forks AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END
           + CASE WHEN m_events > 0 AND total_events IS NOT NULL THEN CAST(20.0 AS DOUBLE) * CAST(total_events AS DOUBLE) / CAST(m_events AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END
           + CASE WHEN m_topics > 0 AND avg_topics IS NOT NULL THEN CAST(20.0 AS DOUBLE) * avg_topics / m_topics ELSE CAST(0.0 AS DOUBLE) END
         AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS health_score
FROM metrics CROSS JOIN maxima
