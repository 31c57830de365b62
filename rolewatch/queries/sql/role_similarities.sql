-- Every pair of open roles that is similar enough, found by complete search.
WITH asked AS (
    SELECT posting_key, skill, count(*) OVER (PARTITION BY posting_key) AS size
    FROM posting_skills JOIN role_lifecycle USING (posting_key)
    WHERE is_active
    QUALIFY size >= 3
)
SELECT a.posting_key, b.posting_key AS similar_key, count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM asked AS a JOIN asked AS b ON a.skill = b.skill AND a.posting_key <> b.posting_key
GROUP BY ALL
HAVING similarity >= 0.5
