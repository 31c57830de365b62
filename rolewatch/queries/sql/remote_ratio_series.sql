SELECT snapshot_date, active_postings, remote_postings,
       round(remote_share * 1000) / 10 AS remote_pct, hiring_companies
FROM market_trends
