SELECT posting_key,
       CASE WHEN contains(lowered, 'analytics engineer') THEN 'Analytics Engineer'
            WHEN contains(lowered, 'data engineer') THEN 'Data Engineer'
            WHEN contains(lowered, 'data analyst') THEN 'Data Analyst'
            WHEN contains(lowered, 'business intelligence') OR contains(lowered, ' bi ') THEN 'BI'
            ELSE 'Other' END AS role_category,
       if(remote, 'Remote', 'Onsite/Hybrid/Unknown') AS remote_bucket,
       if(middle BETWEEN 20000 AND 1000000, middle, NULL) AS salary_mid
FROM (SELECT *, lower(title) AS lowered, list_avg([salary_min, salary_max]) AS middle FROM resolve_postings)
