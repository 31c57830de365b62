SELECT (row_number() OVER (ORDER BY ae_postings + de_postings DESC, skill))::INT AS place,
       skill, ae_postings, de_postings
FROM build_skill_demand
WHERE ae_postings + de_postings > 0
QUALIFY place <= 20
