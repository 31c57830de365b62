WITH paid AS (
    SELECT posting_key, salary_mid, salary_mid / median(salary_mid) OVER (PARTITION BY role_category) AS ratio
    FROM role_salary_basis
    WHERE salary_mid IS NOT NULL
)
SELECT skill, count(*) AS n_with_salary, median(salary_mid) AS median_salary, median(ratio) AS pay_ratio
FROM paid JOIN posting_skills USING (posting_key)
GROUP BY skill
