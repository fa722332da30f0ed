SELECT owner_login AS login, position, full_name AS name, coalesce("language", 'N/A') AS "language",
       stargazers_count AS stars, forks_count AS forks,
       substr(coalesce(description, ''), 1, 100) AS description,
       coalesce(topics, CAST([] AS VARCHAR[]))[1:5] AS topics
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY owner_login
                                      ORDER BY stargazers_count DESC, full_name ASC, repo_id ASC) AS INTEGER) AS position
    FROM account_repos
)
WHERE position <= 10
