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
