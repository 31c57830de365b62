SELECT row_id, source, source_posting_id, company, title, location, url, description, remote,
       salary_min, salary_max, salary_currency,
       make_timestamp(epoch_us(posted_at)) AS posted_at,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       company_norm, title_norm, location_norm,
       company_norm || '|' || title_norm || '|' || location_norm AS posting_key,
       source || ':' || source_posting_id AS listing_id,
       raw_payload
FROM job_postings
WHERE company_norm <> '' AND title_norm <> ''
