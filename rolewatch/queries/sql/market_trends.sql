SELECT ingested_at::DATE AS snapshot_date,
       count(DISTINCT posting_key) AS active_postings,
       count(DISTINCT posting_key) FILTER (remote) AS remote_postings,
       round(1000 * remote_postings / active_postings) / 1000 AS remote_share,
       count(DISTINCT company) AS hiring_companies,
       count(DISTINCT source) AS sources
FROM first_landed_rows
GROUP BY snapshot_date
