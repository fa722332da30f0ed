WITH active AS (
    SELECT DISTINCT actor_login, "language", event_year FROM clean_events WHERE actor_login IS NOT NULL
),
starts AS (
    SELECT actor_login, "language", min(event_year) AS first_year FROM active GROUP BY ALL
),
sizes AS (
    SELECT "language", first_year, count(*) AS size FROM starts GROUP BY ALL
),
years AS (
    SELECT "language", first_year, size,
           unnest(range(first_year, (SELECT max(event_year) + 1 FROM clean_events))) AS "year"
    FROM sizes
),
used AS (
    SELECT "language", first_year, event_year AS "year", count(*) AS developers
    FROM starts JOIN active USING (actor_login, "language")
    GROUP BY ALL
)
SELECT "language", first_year, CAST("year" AS INTEGER) AS "year", coalesce(developers, 0) AS developers,
       coalesce(developers, 0) / size AS retention
FROM years LEFT JOIN used USING ("language", first_year, "year")
