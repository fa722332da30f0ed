-- Rows of each of the nine stored results of the batch trend report.
SELECT 'language_popularity' AS result_name, CAST((SELECT count(*) FROM (
SELECT "year", "language", event_count, "rank"
FROM (
    SELECT "year", "language", event_count,
           CAST(dense_rank() OVER (PARTITION BY "year" ORDER BY event_count DESC) AS INTEGER) AS "rank"
    FROM (
        SELECT event_year AS "year", "language", count(*) AS event_count
        FROM clean_events
        GROUP BY event_year, "language"
    )
)
WHERE "rank" <= 20
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'top_repos_by_stars' AS result_name, CAST((SELECT count(*) FROM (
SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks, count(*) AS total_events
FROM clean_events
GROUP BY repo_name, "language"
ORDER BY max_stars DESC NULLS LAST, repo_name ASC, "language" ASC
LIMIT 100
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'topic_trends' AS result_name, CAST((SELECT count(*) FROM (
SELECT "year", topic, "count", "rank"
FROM (
    SELECT "year", topic, "count",
           CAST(dense_rank() OVER (PARTITION BY "year" ORDER BY "count" DESC) AS INTEGER) AS "rank"
    FROM (
        SELECT event_year AS "year", lower(tag) AS topic, count(*) AS "count"
        FROM (SELECT event_year, unnest(topics) AS tag FROM clean_events)
        WHERE tag IS NOT NULL AND tag <> ''
        GROUP BY event_year, lower(tag)
    )
)
WHERE "rank" <= 15
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'yoy_language_growth' AS result_name, CAST((SELECT count(*) FROM (
SELECT "year", "language", event_count, prev_year_count,
       sign(event_count - prev_year_count)
         * CAST(CAST((2 * CAST(abs(event_count - prev_year_count) AS HUGEINT) * 100 * 100 + prev_year_count)
                // (2 * prev_year_count) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS growth_rate,
       event_count - prev_year_count AS absolute_change
FROM (
    SELECT "year", "language", event_count,
           lag(event_count) OVER (PARTITION BY "language" ORDER BY "year") AS prev_year_count
    FROM (
        SELECT event_year AS "year", "language", count(*) AS event_count
        FROM clean_events
        GROUP BY event_year, "language"
    )
)
WHERE prev_year_count IS NOT NULL
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'star_distribution' AS result_name, CAST((SELECT count(*) FROM (
SELECT "language", repo_count,
       CAST(CAST((2 * CAST(total_stars AS HUGEINT) * 100 + n) // (2 * nullif(n, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_stars,
       median_stars, max_stars, total_stars,
       CAST(round(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS stddev_stars
FROM (
    SELECT "language", count(*) AS repo_count, count(max_stars) AS n,
           CAST(sum(max_stars) AS BIGINT) AS total_stars,
           CAST(quantile_disc(max_stars, 0.5) AS BIGINT) AS median_stars,
           max(max_stars) AS max_stars, stddev_samp(max_stars) AS sd
    FROM (
        SELECT repo_name, "language", max(stars) AS max_stars
        FROM clean_events
        GROUP BY repo_name, "language"
    )
    GROUP BY "language"
)
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'activity_index' AS result_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'ecosystem_health' AS result_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'user_profiles' AS result_name, CAST((SELECT count(*) FROM (
WITH stats AS (
    SELECT actor_login AS username, count(*) AS total_events,
           count(DISTINCT repo_name) AS repos_contributed,
           count(DISTINCT "language") AS languages_used,
           count(DISTINCT event_year) AS years_active,
           max(stars) AS max_repo_stars
    FROM clean_events
    GROUP BY actor_login
),
languages AS (
    SELECT actor_login, "language",
           row_number() OVER (PARTITION BY actor_login ORDER BY count(*) DESC, "language" ASC) AS rn
    FROM clean_events
    GROUP BY actor_login, "language"
),
types AS (
    SELECT actor_login, event_type,
           row_number() OVER (PARTITION BY actor_login ORDER BY count(*) DESC, event_type ASC) AS rn
    FROM clean_events
    WHERE event_type IS NOT NULL
    GROUP BY actor_login, event_type
)
SELECT s.username, s.total_events, s.repos_contributed, s.languages_used, s.years_active, s.max_repo_stars,
       l."language" AS favorite_language,
       coalesce(t.event_type, 'Unknown') AS primary_activity
FROM stats s
LEFT JOIN languages l ON l.actor_login IS NOT DISTINCT FROM s.username AND l.rn = 1
LEFT JOIN types t ON t.actor_login IS NOT DISTINCT FROM s.username AND t.rn = 1
ORDER BY s.total_events DESC, s.username ASC NULLS LAST
LIMIT 5000
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'cleaning_audit' AS result_name, CAST((SELECT count(*) FROM (
SELECT
    raw_records,
    clean_records,
    raw_records - clean_records AS removed_records,
    CAST(CAST((2 * CAST(raw_records - clean_records AS HUGEINT) * 100 * 10 + greatest(raw_records, 1))
         // (2 * greatest(raw_records, 1)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) AS removed_pct
FROM (
    SELECT count(*) AS raw_records, count(*) FILTER (WHERE is_clean) AS clean_records
    FROM flat
)
)) AS BIGINT) AS row_count
