SELECT DISTINCT ON (posting_key) *
FROM job_enrichment
ORDER BY extracted_at DESC, seniority NULLS FIRST, remote_type NULLS FIRST, role_category NULLS FIRST,
         min_years_experience NULLS FIRST, [coalesce('+' || skill, '') FOR skill IN skills] NULLS FIRST
