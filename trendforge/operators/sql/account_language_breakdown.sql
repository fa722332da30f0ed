SELECT login, "language", "count", position
FROM (
    SELECT owner_login AS login, "language", count(*) AS "count",
           CAST(row_number() OVER (PARTITION BY owner_login ORDER BY count(*) DESC, "language" ASC) AS INTEGER) AS position
    FROM account_repos
    WHERE "language" IS NOT NULL AND "language" <> ''
    GROUP BY owner_login, "language"
)
WHERE position <= 10
