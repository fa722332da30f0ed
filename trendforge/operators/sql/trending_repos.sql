WITH yearly AS (
    SELECT event_year AS "year", repo_name, max(stars) AS stars
    FROM clean_events
    WHERE stars IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT *, lag(stars) OVER (PARTITION BY repo_name ORDER BY "year") AS prev_stars FROM yearly
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY "year" ORDER BY stars - prev_stars DESC, repo_name) AS place
    FROM gains
    WHERE prev_stars IS NOT NULL
)
SELECT "year", CAST(place AS INTEGER) AS "position", repo_name, stars, prev_stars, stars - prev_stars AS stars_gained
FROM placed
WHERE place <= 100
