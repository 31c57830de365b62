-- The true counts that the rolling estimates are judged by.
SELECT snapshot_date,
       count(DISTINCT ingested_at::DATE)::INT AS days_seen,
       count(DISTINCT posting_key) AS roles,
       count(DISTINCT listing_id) AS listings,
       count(DISTINCT company) AS companies
FROM (SELECT DISTINCT ingested_at::DATE AS snapshot_date FROM stage_postings)
JOIN stage_postings ON ingested_at::DATE BETWEEN snapshot_date - 29 AND snapshot_date
GROUP BY snapshot_date
