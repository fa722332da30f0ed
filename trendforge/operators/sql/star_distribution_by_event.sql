SELECT "language", event_count,
       CAST(CAST((2 * CAST(total AS HUGEINT) * 100 + n) // (2 * nullif(n, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_stars,
       max_stars,
       CAST(round(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS stddev_stars
FROM (
    SELECT "language", count(*) AS event_count, count(stars) AS n, sum(stars) AS total,
           max(stars) AS max_stars, stddev_pop(stars) AS sd
    FROM clean_events
    GROUP BY "language"
)
