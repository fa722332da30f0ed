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
