SELECT event_year AS "year", event_type, count(*) AS event_count
FROM clean_events
GROUP BY event_year, event_type
