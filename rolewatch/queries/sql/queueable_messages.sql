-- Every entry that the extraction queue may hold for a role.
SELECT DISTINCT posting_key, source || ':' || source_posting_id AS listing_id,
       substring(description, 1, 8000) AS excerpt
FROM staged_messages ANTI JOIN job_enrichment USING (posting_key)
WHERE description <> ''
