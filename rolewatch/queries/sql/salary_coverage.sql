SELECT *, round(100 * n_with_salary / n_postings) AS salary_coverage_pct FROM salary_benchmarks
