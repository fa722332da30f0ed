-- One profile per account over its first page (100) of repositories and of events.
WITH capped_repos AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY owner_login
                                     ORDER BY stargazers_count DESC, full_name ASC, repo_id ASC) AS position
        FROM account_repos
    ) WHERE position <= 100
),
capped_events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY login ORDER BY created_at DESC, event_id ASC) AS position
        FROM account_events
    ) WHERE position <= 100
),
repo_side AS (
    SELECT owner_login AS login,
           CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
           CAST(sum(forks_count) AS BIGINT) AS total_forks,
           count(DISTINCT nullif("language", '')) AS languages_used,
           list({'name': full_name, 'language': coalesce("language", 'N/A'), 'stars': stargazers_count,
                 'forks': forks_count, 'description': substr(coalesce(description, ''), 1, 100),
                 'topics': coalesce(topics, CAST([] AS VARCHAR[]))[1:5]} ORDER BY position)
               FILTER (WHERE position <= 10) AS top_repos
    FROM capped_repos
    GROUP BY owner_login
),
language_counts AS (
    SELECT owner_login AS login, "language", count(*) AS "count",
           row_number() OVER (PARTITION BY owner_login ORDER BY count(*) DESC, "language" ASC) AS pos
    FROM capped_repos
    WHERE "language" IS NOT NULL AND "language" <> ''
    GROUP BY owner_login, "language"
),
language_side AS (
    SELECT login,
           list({'language': "language", 'count': "count"} ORDER BY pos) AS language_breakdown,
           min("language") FILTER (WHERE pos = 1) AS favorite_language
    FROM language_counts
    WHERE pos <= 10
    GROUP BY login
),
type_counts AS (
    SELECT login, coalesce("type", '') AS event_type, count(*) AS "count",
           row_number() OVER (PARTITION BY login ORDER BY count(*) DESC, coalesce("type", '') ASC) AS pos
    FROM capped_events
    GROUP BY login, coalesce("type", '')
),
event_side AS (
    SELECT login,
           list({'event_type': event_type, 'count': "count"} ORDER BY pos) AS activity_breakdown,
           min(event_type) FILTER (WHERE pos = 1) AS primary_activity
    FROM type_counts
    WHERE pos <= 10
    GROUP BY login
)
SELECT a.login AS username, a.name, a.avatar_url, a.bio, a.location, a.company, a.created_at,
       a.public_repos, a.followers, a.following,
       coalesce(r.total_stars, 0) AS total_stars,
       coalesce(r.total_forks, 0) AS total_forks,
       coalesce(l.favorite_language, 'N/A') AS favorite_language,
       coalesce(e.primary_activity, 'N/A') AS primary_activity,
       coalesce(r.languages_used, 0) AS languages_used,
       coalesce(r.top_repos, []) AS top_repos,
       coalesce(l.language_breakdown, []) AS language_breakdown,
       coalesce(e.activity_breakdown, []) AS activity_breakdown
FROM accounts a
LEFT JOIN repo_side r ON r.login = a.login
LEFT JOIN language_side l ON l.login = a.login
LEFT JOIN event_side e ON e.login = a.login
