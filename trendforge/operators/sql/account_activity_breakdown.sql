SELECT login, event_type, "count", position,
       CASE WHEN strpos(event_type, 'Event') > 0
            THEN substr(event_type, 1, strpos(event_type, 'Event') - 1) || substr(event_type, strpos(event_type, 'Event') + 5)
            ELSE event_type END AS label
FROM (
    SELECT login, coalesce("type", '') AS event_type, count(*) AS "count",
           CAST(row_number() OVER (PARTITION BY login ORDER BY count(*) DESC, coalesce("type", '') ASC) AS INTEGER) AS position
    FROM account_events
    GROUP BY login, coalesce("type", '')
)
WHERE position <= 10
