SELECT *
FROM (
    SELECT event_id, login, "type", created_at,
           CAST(row_number() OVER (PARTITION BY login ORDER BY created_at DESC, event_id ASC) AS INTEGER) AS position
    FROM account_events
)
WHERE position <= 100
