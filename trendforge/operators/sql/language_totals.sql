SELECT "language", count(*) AS event_count
FROM clean_events
GROUP BY "language"
ORDER BY event_count DESC, "language" ASC
