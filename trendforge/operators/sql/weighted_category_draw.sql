-- u = first 8 hex digits of md5('42:event_type:' || login) / 2^32; the category is
-- the one whose cumulative-weight interval [lo, hi) holds u * W.
WITH weights AS (
    SELECT DISTINCT category, weight FROM category_weights WHERE dimension = 'event_type'
),
cumulative AS (
    SELECT category,
           sum(coalesce(weight, 0.0)) OVER (ORDER BY category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
    FROM weights
),
ranges AS (
    SELECT category, hi, coalesce(lag(hi) OVER (ORDER BY category), 0.0) AS lo, max(hi) OVER () AS total
    FROM cumulative
),
draws AS (
    SELECT login,
           CAST(CAST('0x' || substr(md5('42:event_type:' || login), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
    FROM accounts
)
SELECT d.login, r.category AS event_type
FROM draws d
LEFT JOIN ranges r ON d.u * r.total >= r.lo AND d.u * r.total < r.hi
