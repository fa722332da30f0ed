SELECT event_year AS "year", "language", count(*) AS event_count
FROM clean_events
GROUP BY event_year, "language"
