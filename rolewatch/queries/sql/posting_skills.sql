SELECT DISTINCT posting_key, coalesce(canonical, skill) AS skill
FROM skill_mentions LEFT JOIN skill_aliases ON lower(alias) = lower(skill)
