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
