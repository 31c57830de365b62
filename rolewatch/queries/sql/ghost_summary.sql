SELECT count(*) AS total_active,
       count(*) FILTER (ghost_suspected) AS ghost_count,
       round(1000 * ghost_count / nullif(total_active, 0)) / 10 AS ghost_pct,
       round(10 * sum(repost_count) / total_active) / 10 AS avg_reposts,
       round(avg(days_span)) AS avg_days_open
FROM build_posting_lifecycle
WHERE is_active
