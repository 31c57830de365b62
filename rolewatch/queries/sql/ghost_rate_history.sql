WITH roles_by_then AS (
    SELECT snapshot_date,
           min(ingested_at)::DATE AS first_day,
           max(ingested_at) AS last_seen,
           count(DISTINCT listing_id) >= 3 OR last_seen::DATE - first_day >= 60 AS suspected,
           last_seen >= max(last_seen) OVER (PARTITION BY snapshot_date) - INTERVAL 36 HOUR AS active
    FROM (SELECT DISTINCT ingested_at::DATE AS snapshot_date FROM first_landed_rows)
    JOIN first_landed_rows ON ingested_at::DATE <= snapshot_date
    GROUP BY snapshot_date, posting_key
)
SELECT snapshot_date,
       count(*) FILTER (active) AS total_active,
       count(*) FILTER (active AND suspected) AS ghost_count,
       count(*) FILTER (first_day = snapshot_date) AS new_roles,
       round(1000 * ghost_count / total_active) / 10 AS ghost_pct
FROM roles_by_then
GROUP BY snapshot_date
