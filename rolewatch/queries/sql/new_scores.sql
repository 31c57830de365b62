-- What a scoring run appends, without the wording of the reason.
SELECT *, TIMESTAMP '2025-05-01' AS scored_at FROM main_profile_scores ANTI JOIN job_fit USING (posting_key)
