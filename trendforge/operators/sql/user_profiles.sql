-- Favourite language and primary type: most frequent value, ties to the
-- smallest; null types are skipped and an account without any gets 'Unknown'.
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
