SELECT DISTINCT ON (posting_key)
       posting_key, listing_id, company, title, location, url, remote, salary_min, salary_max,
       ingested_at AS last_snapshot_at
FROM stage_postings
ORDER BY ingested_at DESC, listing_id, row_id
