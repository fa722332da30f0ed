WITH tags AS (
    SELECT DISTINCT repo_name, lower(tag) AS topic
    FROM (SELECT repo_name, unnest(topics) AS tag FROM clean_events)
    WHERE tag IS NOT NULL AND tag <> ''
),
sizes AS (
    SELECT topic, count(*) AS size FROM tags GROUP BY topic
),
pairs AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS repos
    FROM tags a JOIN tags b ON a.repo_name = b.repo_name AND a.topic < b.topic
    GROUP BY ALL
)
SELECT topic_a, topic_b, repos, repos / (a.size + b.size - repos) AS similarity
FROM pairs JOIN sizes a ON a.topic = topic_a JOIN sizes b ON b.topic = topic_b
