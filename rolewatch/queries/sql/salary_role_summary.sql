SELECT role_category,
       sum(n_postings)::BIGINT AS total_postings,
       sum(n_with_salary)::BIGINT AS postings_with_salary,
       round(avg(median_salary)) AS blended_median
FROM salary_benchmarks
WHERE n_with_salary > 0
GROUP BY ALL
