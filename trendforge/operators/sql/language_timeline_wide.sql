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
-- One column per year; with these tables the ranked years are 2015 to 2026.
SELECT "language", position,
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2015), 0) AS BIGINT) AS "2015",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2016), 0) AS BIGINT) AS "2016",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2017), 0) AS BIGINT) AS "2017",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2018), 0) AS BIGINT) AS "2018",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2019), 0) AS BIGINT) AS "2019",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2020), 0) AS BIGINT) AS "2020",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2021), 0) AS BIGINT) AS "2021",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2022), 0) AS BIGINT) AS "2022",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2023), 0) AS BIGINT) AS "2023",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2024), 0) AS BIGINT) AS "2024",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2025), 0) AS BIGINT) AS "2025",
       CAST(coalesce(sum(event_count) FILTER (WHERE "year" = 2026), 0) AS BIGINT) AS "2026"
FROM grid
GROUP BY "language", position
