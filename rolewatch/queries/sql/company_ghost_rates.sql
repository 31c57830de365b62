SELECT company_norm,
       count(*) AS roles,
       count(*) FILTER (is_active) AS active_roles,
       count(*) FILTER (ghost_suspected) AS ghost_roles,
       count(*) FILTER (is_active AND ghost_suspected) AS active_ghosts,
       sum(repost_count)::BIGINT AS reposts,
       ghost_roles / roles AS ghost_share,
       median(days_span::DOUBLE) AS median_days_span
FROM build_posting_lifecycle
JOIN (
    SELECT DISTINCT ON (posting_key) posting_key, company_norm
    FROM first_landed_rows
    ORDER BY ingested_at DESC, listing_id
) USING (posting_key)
GROUP BY company_norm
