SELECT *, TIMESTAMP '2025-05-01' AS extracted_at
FROM extract_attributes ANTI JOIN job_enrichment USING (posting_key)
