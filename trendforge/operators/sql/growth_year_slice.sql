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
