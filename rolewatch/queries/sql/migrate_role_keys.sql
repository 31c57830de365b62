WITH key_map AS (
    SELECT DISTINCT ON (posting_key) posting_key, company_norm || '|' || title_norm AS new_key
    FROM first_landed_rows
    ORDER BY ingested_at DESC, listing_id
), kept_extractions AS (
    SELECT DISTINCT ON (new_key) new_key, posting_key AS extraction_from
    FROM job_enrichment JOIN key_map USING (posting_key)
    ORDER BY extracted_at DESC, seniority NULLS FIRST, remote_type NULLS FIRST, role_category NULLS FIRST,
             min_years_experience NULLS FIRST, [coalesce('+' || skill, '') FOR skill IN skills] NULLS FIRST, posting_key
), kept_scores AS (
    SELECT DISTINCT ON (new_key) new_key, posting_key AS score_from
    FROM job_fit JOIN key_map USING (posting_key)
    ORDER BY scored_at DESC, fit_score DESC, verdict NULLS FIRST, reason NULLS FIRST, posting_key
), old_keys(old_key) AS (
    SELECT posting_key FROM key_map UNION SELECT posting_key FROM job_enrichment UNION SELECT posting_key FROM job_fit
)
SELECT old_key, new_key,
       (SELECT count(*) FROM job_enrichment WHERE posting_key = old_key) AS enrichment_rows,
       (SELECT count(*) FROM job_fit WHERE posting_key = old_key) AS fit_rows,
       nullif(count(new_key) OVER (PARTITION BY new_key), 0) AS merged_roles,
       extraction_from, score_from
FROM old_keys
LEFT JOIN key_map ON posting_key = old_key
LEFT JOIN kept_extractions USING (new_key)
LEFT JOIN kept_scores USING (new_key)
