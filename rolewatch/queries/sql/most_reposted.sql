SELECT (row_number() OVER (ORDER BY repost_count DESC, posting_key))::INT AS place,
       posting_key, company, title, location, is_active, repost_count, days_span, ghost_suspected
FROM build_posting_lifecycle
QUALIFY place <= 25
