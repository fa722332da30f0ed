WITH counts AS (
    SELECT event_year AS "year", "language", count(*) AS n FROM clean_events GROUP BY ALL
),
totals AS (
    SELECT "year", sum(n) AS total FROM counts GROUP BY "year"
),
shares AS (
    SELECT l."language", t."year", coalesce(c.n, 0) / t.total AS share
    FROM (SELECT DISTINCT "language" FROM counts) l
    CROSS JOIN totals t
    LEFT JOIN counts c ON c."language" = l."language" AND c."year" = t."year"
),
lines AS (
    SELECT "language", coalesce(regr_slope(share, "year"), 0) AS slope, avg(share) AS mean_share,
           avg("year") AS mean_year, max("year") AS last_year, max_by(share, "year") AS last_share
    FROM shares
    GROUP BY "language"
)
SELECT "language", CAST(last_year + ahead AS INTEGER) AS "year", last_share,
       greatest(0.0, least(1.0, mean_share + slope * (last_year + ahead - mean_year))) AS predicted_share
FROM lines CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS ahead)
