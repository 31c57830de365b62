SELECT *,
       round(1000 * ae_postings / postings) / 10 AS ae_pct,
       round(1000 * de_postings / postings) / 10 AS de_pct
FROM build_skill_demand
