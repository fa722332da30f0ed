SELECT source_file, event_id, created_at_text, corrupt_record,
       CASE WHEN corrupt_record IS NOT NULL THEN ['unparsed']
            ELSE list_filter([
                CASE WHEN "language" IS NULL THEN 'language' END,
                CASE WHEN repo_name IS NULL THEN 'repo_name' END,
                CASE WHEN created_at IS NULL THEN 'created_at' END,
                CASE WHEN event_year NOT BETWEEN 2015 AND 2026 THEN 'year' END
            ], lambda reason: reason IS NOT NULL)
       END AS reasons
FROM flat
WHERE NOT is_clean
