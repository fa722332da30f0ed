WITH known AS (
    SELECT DISTINCT "year", category, weight FROM category_weights WHERE dimension = 'language'
),
known_years AS (SELECT DISTINCT "year" FROM known),
categories AS (SELECT DISTINCT category FROM known),
grid AS (
    SELECT CAST(y.generate_series AS INTEGER) AS "year", c.category
    FROM generate_series(2015, 2026) y CROSS JOIN categories c
),
ends AS (
    SELECT g."year", g.category,
           (SELECT max(k."year") FROM known_years k WHERE k."year" <= g."year") AS a,
           (SELECT min(k."year") FROM known_years k WHERE k."year" >= g."year") AS b
    FROM grid g
),
valued AS (
    SELECT e.*,
           coalesce((SELECT k.weight FROM known k WHERE k."year" = e.a AND k.category = e.category), 0.0) AS wa,
           coalesce((SELECT k.weight FROM known k WHERE k."year" = e.b AND k.category = e.category), 0.0) AS wb
    FROM ends e
),
per_year AS (
    SELECT "year", category,
           CASE WHEN a IS NULL THEN wb
                WHEN b IS NULL THEN wa
                WHEN a = b THEN wa
                ELSE wa + (wb - wa) * CAST("year" - a AS DOUBLE) / CAST(b - a AS DOUBLE) END AS weight
    FROM valued
),
cumulative AS (
    SELECT "year", category,
           sum(weight) OVER (PARTITION BY "year" ORDER BY category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
    FROM per_year
),
ranges AS (
    SELECT "year", category, hi,
           coalesce(lag(hi) OVER (PARTITION BY "year" ORDER BY category), 0.0) AS lo,
           max(hi) OVER (PARTITION BY "year") AS total
    FROM cumulative
),
parsed AS (
    SELECT login,
           CASE
               WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
               THEN try_cast(
                   CASE
                       WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN replace(created_at, ' ', 'T')
                       ELSE replace(created_at, ' ', 'T') || 'Z'
                   END AS TIMESTAMPTZ)
           END AS ts
    FROM accounts
),
draws AS (
    SELECT login,
           CASE WHEN ts IS NOT NULL
                THEN CAST(least(greatest(year(make_timestamp(epoch_us(ts))), 2015), 2026) AS INTEGER) END AS "year",
           CAST(CAST('0x' || substr(md5('42:language:' || login), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
    FROM parsed
)
SELECT d.login, d."year", r.category AS "language"
FROM draws d
LEFT JOIN ranges r
  ON r."year" = d."year" AND r.total > 0 AND d.u * r.total >= r.lo AND d.u * r.total < r.hi
