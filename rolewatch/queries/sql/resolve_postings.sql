SELECT DISTINCT ON (posting_key)
       posting_key, company, title, location, url, source, remote, salary_min, salary_max, salary_currency,
       posted_at, ingested_at AS last_snapshot_at, description
FROM first_landed_rows
ORDER BY ingested_at DESC, listing_id
