SELECT 'summary' AS dataset, count(*) AS row_count FROM overview_summary
UNION ALL SELECT 'top_companies', count(*) FROM top_companies
UNION ALL SELECT 'top_skills', count(*) FROM top_skills WHERE place <= 15
UNION ALL SELECT 'top25', count(*) FROM top_skills
UNION ALL SELECT 'skills', count(*) FROM skill_share_table
UNION ALL SELECT 'ae_vs_de', count(*) FROM skill_role_split
UNION ALL SELECT 'market_trend', count(*) FROM market_volume_series
UNION ALL SELECT 'trends', count(*) FROM remote_ratio_series
UNION ALL SELECT 'ghost_summary', count(*) FROM ghost_summary
UNION ALL SELECT 'ghost_reasons', count(*) FROM ghost_reasons
UNION ALL SELECT 'ghost_jobs', count(*) FROM top_ghost_postings
UNION ALL SELECT 'salary', count(*) FROM salary_coverage
UNION ALL SELECT 'role_summary', count(*) FROM salary_role_summary
