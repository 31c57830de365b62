WITH asked AS (
    SELECT posting_key, skill, count(*) OVER (PARTITION BY skill) AS roles
    FROM posting_skills SEMI JOIN resolve_postings USING (posting_key)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT posting_key) FROM asked) / max(a.roles * b.roles) AS lift
FROM asked AS a JOIN asked AS b ON a.posting_key = b.posting_key AND a.skill < b.skill
GROUP BY a.skill, b.skill
