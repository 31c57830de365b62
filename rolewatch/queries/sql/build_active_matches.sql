SELECT posting_key, company, title, role_category, location, remote_type, seniority, salary_min, salary_max,
       skills, url, fit_score, verdict, reason, is_active, first_seen, repost_count, days_span
FROM enrich_postings JOIN role_lifecycle USING (posting_key) JOIN latest_scores USING (posting_key)
WHERE is_active
