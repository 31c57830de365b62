SELECT posting_key, company, title, location, remote, salary_min, salary_max, url, source,
       first_seen, last_seen, is_active, repost_count, days_span, days_since_first_seen,
       repost_count >= 2 OR (is_active AND days_span >= 60) AS ghost_suspected,
       CASE WHEN repost_count >= 2 THEN format('reposted {} times', repost_count)
            WHEN ghost_suspected THEN format('open {} days', days_span) END AS ghost_reason
FROM resolve_postings JOIN role_lifecycle USING (posting_key)
