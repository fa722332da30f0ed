WITH totals AS (
    SELECT owner_login AS login, count(*) AS repo_count,
           CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
           CAST(sum(forks_count) AS BIGINT) AS total_forks,
           count(DISTINCT nullif("language", '')) AS languages_used
    FROM account_repos
    GROUP BY owner_login
),
favourite AS (
    SELECT owner_login, "language",
           row_number() OVER (PARTITION BY owner_login ORDER BY count(*) DESC, "language" ASC) AS rn
    FROM account_repos
    WHERE "language" IS NOT NULL AND "language" <> ''
    GROUP BY owner_login, "language"
)
SELECT t.login, t.repo_count, t.total_stars, t.total_forks, t.languages_used,
       coalesce(f."language", 'N/A') AS favorite_language
FROM totals t
LEFT JOIN favourite f ON f.owner_login = t.login AND f.rn = 1
