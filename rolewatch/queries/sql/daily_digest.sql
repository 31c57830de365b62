SELECT first_seen::DATE AS digest_date,
       (row_number() OVER (PARTITION BY digest_date ORDER BY fit_score DESC, posting_key))::INT AS place,
       posting_key, company, title, url, fit_score, verdict, ghost_suspected
FROM build_posting_lifecycle JOIN latest_scores USING (posting_key)
QUALIFY place <= 10
