SELECT "year", topic, mention_count, prev_year_count,
       sign(mention_count - prev_year_count)
         * CAST(CAST((2 * CAST(abs(mention_count - prev_year_count) AS HUGEINT) * 100 * 100 + prev_year_count)
                // (2 * prev_year_count) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS growth_rate,
       mention_count - prev_year_count AS absolute_change
FROM (
    SELECT "year", topic, mention_count,
           lag(mention_count) OVER (PARTITION BY topic ORDER BY "year") AS prev_year_count
    FROM (
        SELECT event_year AS "year", lower(tag) AS topic, count(*) AS mention_count
        FROM (SELECT event_year, unnest(topics) AS tag FROM clean_events)
        WHERE tag IS NOT NULL AND tag <> ''
        GROUP BY event_year, lower(tag)
    )
)
WHERE prev_year_count IS NOT NULL
