SELECT role_category, remote_bucket, count(*) AS n_postings, count(salary_mid) AS n_with_salary,
       round(avg(salary_mid)) AS avg_salary, round(median(salary_mid)) AS median_salary,
       round(min(salary_mid)) AS min_salary, round(max(salary_mid)) AS max_salary
FROM role_salary_basis
GROUP BY ALL
