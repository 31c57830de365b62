SELECT (row_number() OVER (ORDER BY repost_count DESC, days_span DESC, posting_key))::INT AS place,
       posting_key, company, title, location, first_seen, repost_count, days_span, ghost_reason, url
FROM build_posting_lifecycle
WHERE is_active AND ghost_suspected
QUALIFY place <= 100
