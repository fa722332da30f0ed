WITH counts AS (
    SELECT actor_login, event_year AS "year", "language", count(*) AS n
    FROM clean_events
    WHERE actor_login IS NOT NULL
    GROUP BY ALL
),
main AS (
    SELECT actor_login, "year", "language"
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY actor_login, "year" ORDER BY n DESC, "language") = 1
),
moves AS (
    SELECT "year", lag("language") OVER (PARTITION BY actor_login ORDER BY "year") AS from_language,
           "language" AS to_language
    FROM main
)
SELECT "year", from_language, to_language, count(*) AS developers
FROM moves
WHERE from_language IS NOT NULL
GROUP BY ALL
