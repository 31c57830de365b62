SELECT profile_id,
       (row_number() OVER (PARTITION BY profile_id ORDER BY fit_score DESC, posting_key))::INT AS place,
       posting_key, company, title, url, fit_score, verdict
FROM profile_scores JOIN build_posting_lifecycle USING (posting_key)
WHERE is_active
QUALIFY place <= 20
