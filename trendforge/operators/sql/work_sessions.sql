WITH marked AS (
    SELECT login, created_at,
           CASE WHEN created_at - lag(created_at) OVER (PARTITION BY login ORDER BY created_at) < INTERVAL 2 HOUR
                THEN 0 ELSE 1 END AS begins
    FROM account_events
),
numbered AS (
    SELECT login, created_at,
           sum(begins) OVER (PARTITION BY login ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events
FROM numbered
GROUP BY login, session
