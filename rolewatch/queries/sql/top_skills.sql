SELECT (row_number() OVER (ORDER BY postings DESC, skill))::INT AS place, * EXCLUDE (companies)
FROM build_skill_demand
QUALIFY place <= 25
