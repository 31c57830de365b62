-- Each month's state is worked out in full from all snapshots merged by then.
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS month FROM job_postings
), so_far AS (
    SELECT * FROM months JOIN monthly_merged_rows ON build_month <= month
), shown AS (
    SELECT DISTINCT ON (month, posting_key) * FROM so_far ORDER BY ingested_at DESC, listing_id
), histories AS (
    SELECT month, posting_key, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
           count(*) AS n_snapshots, count(DISTINCT listing_id) - 1 AS repost_count,
           (last_seen::DATE - first_seen::DATE)::INT AS days_span,
           last_seen >= max(last_seen) OVER (PARTITION BY month) - INTERVAL 36 HOUR AS is_active
    FROM so_far
    GROUP BY month, posting_key
)
SELECT month AS build_month, posting_key, title, url, salary_min, salary_max,
       first_seen, last_seen, n_snapshots, repost_count, days_span, is_active,
       repost_count >= 2 OR (is_active AND days_span >= 60) AS ghost_suspected,
       CASE WHEN lag(is_active) OVER role IS NULL THEN 'new'
            WHEN lag(is_active) OVER role <> is_active THEN if(is_active, 'reopened', 'closed') END AS change
FROM shown JOIN histories USING (month, posting_key)
WINDOW role AS (PARTITION BY posting_key ORDER BY month)
