SELECT DISTINCT ON (posting_key) *
FROM job_fit
ORDER BY scored_at DESC, fit_score DESC, verdict NULLS FIRST, reason NULLS FIRST
