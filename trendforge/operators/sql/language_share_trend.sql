SELECT "year", "language", event_count, year_total, share, prev_share, share - prev_share AS share_change
FROM (
    SELECT "year", "language", event_count, year_total, share,
           lag(share) OVER (PARTITION BY "language" ORDER BY "year") AS prev_share
    FROM (
        SELECT "year", "language", event_count,
               sum(event_count) OVER (PARTITION BY "year") AS year_total,
               CAST(event_count AS DOUBLE) / CAST(sum(event_count) OVER (PARTITION BY "year") AS DOUBLE) AS share
        FROM (
            SELECT event_year AS "year", "language", count(*) AS event_count
            FROM clean_events
            GROUP BY event_year, "language"
        )
    )
)
