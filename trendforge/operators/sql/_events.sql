-- Flat events from the landed log, and the clean events every analysis uses.
-- Event times: date, 'T' or a space, time, optional fraction, optional zone;
-- text without a zone is UTC; event_year is the UTC calendar year.
flat_events AS (
    SELECT
        id AS event_id,
        "type" AS event_type,
        actor.login AS actor_login,
        repo.name AS repo_name,
        repo."language" AS "language",
        repo.stars AS stars,
        repo.forks AS forks,
        repo.topics AS topics,
        CASE
            WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(
                CASE
                    WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN replace(created_at, ' ', 'T')
                    ELSE replace(created_at, ' ', 'T') || 'Z'
                END AS TIMESTAMPTZ)
        END AS created_at,
        source_file,
        repo.open_issues AS open_issues,
        activity_log.created_at AS created_at_text,
        corrupt_record
    FROM activity_log
),
flat_with_year AS (
    SELECT *, CAST(year(make_timestamp(epoch_us(created_at))) AS INTEGER) AS event_year
    FROM flat_events
),
flat AS (
    SELECT
        *,
        coalesce("language" IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
                 AND event_year BETWEEN 2015 AND 2026, false) AS is_clean
    FROM flat_with_year
),
clean_events AS (
    SELECT * FROM flat WHERE is_clean
)
