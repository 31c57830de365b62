WITH histories AS (
    SELECT posting_key,
           min(ingested_at) AS first_seen,
           max(ingested_at) AS last_seen,
           count(DISTINCT listing_id) - 1 AS repost_count,
           (last_seen::DATE - first_seen::DATE)::INT AS days_span,
           last_seen >= max(last_seen) OVER () - INTERVAL 36 HOUR AS is_active
    FROM stage_postings
    GROUP BY posting_key
)
SELECT *,
       if(repost_count >= 2, format('reposted {} times', repost_count), format('open {} days', days_span))
           AS ghost_reason
FROM histories
WHERE repost_count >= 2 OR (is_active AND days_span >= 60)
