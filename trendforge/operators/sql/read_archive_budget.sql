-- Walk days backwards from the latest, hours 0-23 within a day; take a file
-- while the bytes taken before it are under half the total size.
WITH files AS (
    SELECT file_name, size_bytes,
           CAST(make_timestamp(epoch_us(hour_start)) AS DATE) AS "day",
           hour(make_timestamp(epoch_us(hour_start))) AS "hour"
    FROM archive_files
),
walk AS (
    SELECT file_name, size_bytes,
           CAST(coalesce(sum(size_bytes) OVER (ORDER BY "day" DESC, "hour" ASC, file_name ASC
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bytes_before
    FROM files
),
taken AS (
    SELECT * FROM walk WHERE bytes_before < (SELECT CAST(floor(sum(size_bytes) / 2) AS BIGINT) FROM archive_files)
),
lines AS (
    SELECT source_file, count(*) AS lines FROM activity_log GROUP BY source_file
)
SELECT t.file_name, t.size_bytes, t.bytes_before, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
FROM taken t LEFT JOIN lines l ON l.source_file = t.file_name
