SELECT posting_key,
       min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen,
       count(DISTINCT listing_id) AS n_listings,
       n_listings - 1 AS repost_count,
       (last_seen::DATE - first_seen::DATE)::INT AS days_span,
       count(*) AS n_snapshots,
       last_seen >= (SELECT max(ingested_at) FROM first_landed_rows) - INTERVAL 36 HOUR AS is_active,
       (DATE '2025-05-01' - first_seen::DATE)::INT AS days_since_first_seen
FROM first_landed_rows
GROUP BY posting_key
