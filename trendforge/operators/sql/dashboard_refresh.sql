-- Rows of each of the twelve stored dashboard reports.
SELECT 'report_overview' AS report_name, CAST((SELECT count(*) FROM (
WITH popularity AS (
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
)
SELECT (SELECT count(*) FROM clean_events) AS events_processed,
       (SELECT count(DISTINCT "language") FROM popularity) AS languages,
       (SELECT count(DISTINCT "year") FROM popularity) AS years
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'language_timeline' AS report_name, CAST((SELECT count(*) FROM (
WITH popularity AS (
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
),
ordered AS (
    SELECT "language", row_number() OVER (ORDER BY "year", "rank", "language") AS rn FROM popularity
),
leaders AS (
    SELECT "language", CAST(row_number() OVER (ORDER BY min(rn)) AS INTEGER) AS position
    FROM ordered
    GROUP BY "language"
    ORDER BY min(rn)
    LIMIT 10
),
years AS (SELECT DISTINCT "year" FROM popularity),
grid AS (
    SELECT l."language", y."year", coalesce(p.event_count, 0) AS event_count, l.position
    FROM leaders l CROSS JOIN years y
    LEFT JOIN popularity p ON p."language" = l."language" AND p."year" = y."year"
)
SELECT "language", "year", event_count, position FROM grid
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'latest_year_languages' AS report_name, CAST((SELECT count(*) FROM (
WITH popularity AS (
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
)
SELECT * FROM popularity
WHERE "year" = (SELECT max("year") FROM popularity)
ORDER BY event_count DESC, "language" ASC
LIMIT 15
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'latest_year_topics' AS report_name, CAST((SELECT count(*) FROM (
WITH trends AS (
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
)
SELECT * FROM trends
WHERE "year" = (SELECT max("year") FROM trends)
ORDER BY "count" DESC, topic ASC
LIMIT 12
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'growth_year_slice' AS report_name, CAST((SELECT count(*) FROM (
WITH growth AS (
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
)
SELECT * FROM growth
WHERE "year" = (SELECT CASE WHEN bool_or("year" = 2025) THEN 2025 ELSE max("year") END FROM growth)
ORDER BY growth_rate DESC, "language" ASC
LIMIT 15
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'language_share_of_slice' AS report_name, CAST((SELECT count(*) FROM (
WITH slice AS (
WITH popularity AS (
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
)
SELECT * FROM popularity
WHERE "year" = (SELECT max("year") FROM popularity)
ORDER BY event_count DESC, "language" ASC
LIMIT 15
)
SELECT *, CAST(event_count AS DOUBLE) / CAST(sum(event_count) OVER (PARTITION BY "year") AS DOUBLE) AS share
FROM slice
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'topic_share_of_slice' AS report_name, CAST((SELECT count(*) FROM (
WITH slice AS (
WITH trends AS (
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
)
SELECT * FROM trends
WHERE "year" = (SELECT max("year") FROM trends)
ORDER BY "count" DESC, topic ASC
LIMIT 12
)
SELECT *, CAST("count" AS DOUBLE) / CAST(sum("count") OVER (PARTITION BY "year") AS DOUBLE) AS share
FROM slice
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'stars_leaderboard' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'activity_leaderboard' AS report_name, CAST((SELECT count(*) FROM (
WITH top AS (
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
)
SELECT CAST(row_number() OVER (ORDER BY activity_score DESC, repo_name ASC, "language" ASC) AS INTEGER) AS position, *
FROM top
ORDER BY position
LIMIT 50
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'star_leaders_by_mean' AS report_name, CAST((SELECT count(*) FROM (
WITH dist AS (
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
)
SELECT "language", avg_stars, median_stars
FROM dist
ORDER BY avg_stars DESC NULLS LAST, "language" ASC
LIMIT 15
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'star_leaders_by_total' AS report_name, CAST((SELECT count(*) FROM (
WITH dist AS (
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
)
SELECT "language", total_stars, sign(total_stars) * CAST(CAST((2 * CAST(abs(total_stars) AS HUGEINT) * 10 + 1000000) // (2 * nullif(1000000, 0)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) AS total_stars_millions
FROM dist
ORDER BY total_stars DESC NULLS LAST, "language" ASC
LIMIT 15
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'health_profile' AS report_name, CAST((SELECT count(*) FROM (
WITH health AS (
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
),
pool AS (
    SELECT *, CAST(row_number() OVER (ORDER BY health_score DESC NULLS LAST, "language" ASC) AS INTEGER) AS position
    FROM health
    ORDER BY position
    LIMIT 15
),
maxima AS (
    SELECT max(total_repos) AS m_repos, max(total_stars) AS m_stars, max(total_forks) AS m_forks,
           max(total_events) AS m_events, max(avg_topics) AS m_topics
    FROM pool
),
shown AS (SELECT * FROM pool CROSS JOIN maxima WHERE position <= 5)
SELECT "language", position, 'repos' AS metric, CASE WHEN m_repos > 0 AND total_repos IS NOT NULL THEN sign(CAST(total_repos AS HUGEINT) * 100) * CAST(CAST((2 * CAST(abs(CAST(total_repos AS HUGEINT) * 100) AS HUGEINT) * 10 + m_repos) // (2 * nullif(m_repos, 0)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) ELSE 0.0 END AS pct FROM shown
UNION ALL
SELECT "language", position, 'stars', CASE WHEN m_stars > 0 AND total_stars IS NOT NULL THEN sign(CAST(total_stars AS HUGEINT) * 100) * CAST(CAST((2 * CAST(abs(CAST(total_stars AS HUGEINT) * 100) AS HUGEINT) * 10 + m_stars) // (2 * nullif(m_stars, 0)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) ELSE 0.0 END FROM shown
UNION ALL
SELECT "language", position, 'forks', CASE WHEN m_forks > 0 AND total_forks IS NOT NULL THEN sign(CAST(total_forks AS HUGEINT) * 100) * CAST(CAST((2 * CAST(abs(CAST(total_forks AS HUGEINT) * 100) AS HUGEINT) * 10 + m_forks) // (2 * nullif(m_forks, 0)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) ELSE 0.0 END FROM shown
UNION ALL
SELECT "language", position, 'activity', CASE WHEN m_events > 0 AND total_events IS NOT NULL THEN sign(CAST(total_events AS HUGEINT) * 100) * CAST(CAST((2 * CAST(abs(CAST(total_events AS HUGEINT) * 100) AS HUGEINT) * 10 + m_events) // (2 * nullif(m_events, 0)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) ELSE 0.0 END FROM shown
UNION ALL
SELECT "language", position, 'topics',
       CASE WHEN m_topics > 0 AND avg_topics IS NOT NULL
            THEN CAST(round(CAST(CAST(CAST(100.0 AS DOUBLE) * avg_topics / m_topics AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE)
            ELSE 0.0 END
FROM shown
)) AS BIGINT) AS row_count
