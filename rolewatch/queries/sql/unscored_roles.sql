-- The scoring requests without the wording of their prompts.
SELECT posting_key, title, company, location, remote_type, role_category, salary_min, salary_max, skills,
       substring(coalesce(description, ''), 1, 3000) AS excerpt,
       (SELECT min(profile_id) FROM candidate_profiles) AS profile_id
FROM target_roles ANTI JOIN job_fit USING (posting_key)
