SELECT tag AS topic, count(*) AS mentions
FROM (SELECT unnest(topics) AS tag FROM clean_events)
WHERE tag IS NOT NULL AND tag <> ''
GROUP BY tag
