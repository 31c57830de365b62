SELECT md5(listing_id || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS snapshot_id,
       posting_key, listing_id, url, salary_min, salary_max, ingested_at, build_month
FROM monthly_merged_rows
