SELECT (row_number() OVER (ORDER BY count(*) DESC, skill))::INT AS place, skill, count(*) AS mentions
FROM skill_mentions
GROUP BY skill
QUALIFY place <= 25
