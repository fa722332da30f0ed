SELECT *
FROM (
    SELECT repo_id, owner_login, full_name, "language", description, stargazers_count, forks_count, topics,
           CAST(row_number() OVER (PARTITION BY owner_login
                                   ORDER BY stargazers_count DESC, full_name ASC, repo_id ASC) AS INTEGER) AS position
    FROM account_repos
)
WHERE position <= 100
