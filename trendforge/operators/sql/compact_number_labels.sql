WITH top AS (
SELECT repo_name, "language", max(stars) AS max_stars, max(forks) AS max_forks, count(*) AS total_events
FROM clean_events
GROUP BY repo_name, "language"
ORDER BY max_stars DESC NULLS LAST, repo_name ASC, "language" ASC
LIMIT 100
)
SELECT repo_name, "language", CASE WHEN max_stars IS NULL THEN NULL WHEN max_stars >= 1000000 THEN CAST(((20 * CAST(max_stars AS HUGEINT) + 1000000) // 2000000) // 10 AS VARCHAR) || '.' || CAST(((20 * CAST(max_stars AS HUGEINT) + 1000000) // 2000000) % 10 AS VARCHAR) || 'M' WHEN max_stars >= 1000 THEN CAST(((20 * CAST(max_stars AS HUGEINT) + 1000) // 2000) // 10 AS VARCHAR) || '.' || CAST(((20 * CAST(max_stars AS HUGEINT) + 1000) // 2000) % 10 AS VARCHAR) || 'K' ELSE CAST(max_stars AS VARCHAR) END AS stars_label, CASE WHEN max_forks IS NULL THEN NULL WHEN max_forks >= 1000000 THEN CAST(((20 * CAST(max_forks AS HUGEINT) + 1000000) // 2000000) // 10 AS VARCHAR) || '.' || CAST(((20 * CAST(max_forks AS HUGEINT) + 1000000) // 2000000) % 10 AS VARCHAR) || 'M' WHEN max_forks >= 1000 THEN CAST(((20 * CAST(max_forks AS HUGEINT) + 1000) // 2000) // 10 AS VARCHAR) || '.' || CAST(((20 * CAST(max_forks AS HUGEINT) + 1000) // 2000) % 10 AS VARCHAR) || 'K' ELSE CAST(max_forks AS VARCHAR) END AS forks_label
FROM top
