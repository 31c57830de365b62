SELECT posting_key, company, title, location, url, source, salary_min, salary_max, posted_at, description,
       coalesce(remote_type, if(remote, 'remote', 'unknown')) AS remote_type,
       seniority, role_category, min_years_experience, skills,
       extracted_at IS NOT NULL AS is_enriched
FROM resolve_postings LEFT JOIN latest_extractions USING (posting_key)
