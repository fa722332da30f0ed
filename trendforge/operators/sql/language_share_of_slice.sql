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
