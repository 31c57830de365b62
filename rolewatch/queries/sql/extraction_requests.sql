SELECT posting_key,
       concat_ws(chr(10), 'Extract structured fields from this job posting.', '', concat('Title: ', title),
                 concat('Company: ', company), concat('Location: ', location), '', 'Job description:',
                 substring(description, 1, 8000)) AS prompt,
       length(description) > 8000 AS truncated
FROM resolve_postings ANTI JOIN job_enrichment USING (posting_key)
WHERE description <> ''
