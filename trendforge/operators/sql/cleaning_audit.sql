SELECT
    raw_records,
    clean_records,
    raw_records - clean_records AS removed_records,
    CAST(CAST((2 * CAST(raw_records - clean_records AS HUGEINT) * 100 * 10 + greatest(raw_records, 1))
         // (2 * greatest(raw_records, 1)) AS DECIMAL(38, 0)) * 0.1 AS DOUBLE) AS removed_pct
FROM (
    SELECT count(*) AS raw_records, count(*) FILTER (WHERE is_clean) AS clean_records
    FROM flat
)
