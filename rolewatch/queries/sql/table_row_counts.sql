SELECT 'RAW' AS table_schema, 'job_postings' AS table_name, count(*) AS row_count,
       make_timestamp(epoch_us(max(loaded_at))) AS last_written_at
FROM job_postings
UNION ALL SELECT 'RAW', 'job_enrichment', count(*), max(extracted_at) FROM job_enrichment
UNION ALL SELECT 'RAW', 'job_fit', count(*), max(scored_at) FROM job_fit
