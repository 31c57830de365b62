SELECT (row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST))::INT AS place,
       company, count(*) AS open_roles, round(avg(fit_score)) AS avg_fit
FROM build_active_matches
GROUP BY company
QUALIFY place <= 15
