SELECT "year", "language", event_count, prev_year_count,
       CASE WHEN prev_year_count IS NOT NULL THEN
           sign(event_count - prev_year_count)
             * CAST(CAST((2 * CAST(abs(event_count - prev_year_count) AS HUGEINT) * 100 * 100 + prev_year_count)
                    // (2 * prev_year_count) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE)
       END AS growth_rate,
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
