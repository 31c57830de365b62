-- What a renewal appends to the enrichment log.
SELECT extract_attributes.*,
       greatest((SELECT make_timestamp(epoch_us(max(ingested_at))) FROM job_postings),
                (SELECT max(extracted_at) FROM job_enrichment),
                (SELECT max(scored_at) FROM job_fit)) + INTERVAL 1 SECOND AS extracted_at
FROM extract_attributes SEMI JOIN stale_enrichment USING (posting_key)
