SELECT *
FROM enrich_postings
WHERE role_category IN
      ('Analytics Engineer', 'Data Engineer', 'Data Analyst', 'BI', 'Data Scientist', 'ML Engineer')
