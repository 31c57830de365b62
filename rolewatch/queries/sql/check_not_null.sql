WITH counts(table_name, row_count, filled) AS (
    SELECT 'job_postings', (SELECT count(*) FROM job_postings), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM job_postings) AS filled
    UNION ALL
    SELECT 'job_enrichment', (SELECT count(*) FROM job_enrichment), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM job_enrichment) AS filled
    UNION ALL
    SELECT 'job_fit', (SELECT count(*) FROM job_fit), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM job_fit) AS filled
)
SELECT table_name, column_name, row_count,
       row_count - (filled ->> column_name)::BIGINT AS null_count, null_count = 0 AS passed
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counts)
