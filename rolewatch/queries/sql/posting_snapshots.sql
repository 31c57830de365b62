SELECT md5(listing_id || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS snapshot_id,
       posting_key, listing_id, source, source_posting_id, company, title, location, url, remote,
       salary_min, salary_max, salary_currency, posted_at, ingested_at, description
FROM first_landed_rows
