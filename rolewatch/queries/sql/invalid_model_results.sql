WITH fields(table_name, posting_key, written_at, column_name, bad_value, is_valid) AS (
    SELECT 'job_enrichment', posting_key, extracted_at, 'seniority', seniority,
           seniority IN ('junior', 'mid', 'senior', 'staff', 'lead', 'manager', 'unknown')
    FROM job_enrichment
    UNION ALL
    SELECT 'job_enrichment', posting_key, extracted_at, 'remote_type', remote_type,
           remote_type IN ('remote', 'hybrid', 'onsite', 'unknown')
    FROM job_enrichment
    UNION ALL
    SELECT 'job_enrichment', posting_key, extracted_at, 'role_category', role_category,
           role_category IN ('Analytics Engineer', 'Data Engineer', 'Data Analyst', 'BI', 'Data Scientist',
                             'ML Engineer', 'Other')
    FROM job_enrichment
    UNION ALL
    SELECT 'job_fit', posting_key, scored_at, 'fit_score', fit_score::VARCHAR, fit_score BETWEEN 0 AND 100
    FROM job_fit
    UNION ALL
    SELECT 'job_fit', posting_key, scored_at, 'verdict', verdict, verdict IN ('strong', 'possible', 'weak')
    FROM job_fit
)
SELECT * EXCLUDE (is_valid) FROM fields WHERE is_valid IS NOT TRUE
