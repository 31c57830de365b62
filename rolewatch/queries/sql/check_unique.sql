WITH keys(table_name, column_name, repeated_value) AS (
    SELECT 'job_postings', 'row_id', row_id::VARCHAR FROM job_postings
    UNION ALL
    SELECT 'stage_postings', 'snapshot_id', md5(listing_id || strftime(ingested_at, '|%Y-%m-%d %H:%M:%S.%f'))
    FROM stage_postings
    UNION ALL SELECT 'job_enrichment', 'posting_key', posting_key FROM job_enrichment
    UNION ALL SELECT 'job_fit', 'posting_key', posting_key FROM job_fit
    UNION ALL SELECT 'skill_aliases', 'alias', alias FROM skill_aliases
)
SELECT *, count(repeated_value) AS occurrences FROM keys GROUP BY ALL HAVING occurrences > 1
