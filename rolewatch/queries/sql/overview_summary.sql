SELECT count(*) AS active_postings,
       count(DISTINCT company) AS hiring_companies,
       round(10 * sum(fit_score) / count(*)) / 10 AS avg_fit_score,
       round(1000 * sum((lower(remote_type) = 'remote')::INT) / count(*)) / 10 AS remote_pct
FROM build_active_matches
