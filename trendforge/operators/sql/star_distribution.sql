-- Over repositories; the median is the exact lower median, which an
-- approximate median with enough accuracy reproduces on small groups.
SELECT "language", repo_count,
       CAST(CAST((2 * CAST(total_stars AS HUGEINT) * 100 + n) // (2 * nullif(n, 0)) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_stars,
       median_stars, max_stars, total_stars,
       CAST(round(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS stddev_stars
FROM (
    SELECT "language", count(*) AS repo_count, count(max_stars) AS n,
           CAST(sum(max_stars) AS BIGINT) AS total_stars,
           CAST(quantile_disc(max_stars, 0.5) AS BIGINT) AS median_stars,
           max(max_stars) AS max_stars, stddev_samp(max_stars) AS sd
    FROM (
        SELECT repo_name, "language", max(stars) AS max_stars
        FROM clean_events
        GROUP BY repo_name, "language"
    )
    GROUP BY "language"
)
