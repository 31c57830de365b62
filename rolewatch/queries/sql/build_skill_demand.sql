SELECT skill,
       count(*) AS postings,
       count(DISTINCT company) AS companies,
       count(*) FILTER (role_category = 'Analytics Engineer') AS ae_postings,
       count(*) FILTER (role_category = 'Data Engineer') AS de_postings
FROM posting_skills JOIN enrich_postings USING (posting_key)
GROUP BY skill
