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
)
SELECT "year", category,
       CASE WHEN a IS NULL THEN wb
            WHEN b IS NULL THEN wa
            WHEN a = b THEN wa
            ELSE wa + (wb - wa) * CAST("year" - a AS DOUBLE) / CAST(b - a AS DOUBLE) END AS weight
FROM valued
