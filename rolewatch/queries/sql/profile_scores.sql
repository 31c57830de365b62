-- Every target role's rule-based score against every profile, without the wording of the reason.
WITH wishes AS (
    SELECT profile_id, salary_floor_usd,
           [lower(entry) FOR entry IN target_titles IF entry <> ''] AS titles,
           [lower(entry) FOR entry IN core_stack IF entry <> ''] AS tools,
           [lower(entry) FOR entry IN seniority IF entry <> ''] AS levels,
           [lower(entry) FOR entry IN locations IF entry <> ''] AS places,
           [lower(entry) FOR entry IN dealbreakers IF entry <> ''] AS phrases
    FROM candidate_profiles
), offers AS (
    SELECT *, unnest((SELECT list(wishes) FROM wishes), max_depth := 2)
    FROM target_roles
    LEFT JOIN (SELECT posting_key, list(lower(skill)) AS stack FROM posting_skills GROUP BY ALL) USING (posting_key)
), points AS (
    SELECT profile_id, posting_key,
           if(len(tools) > 0 AND len(stack) > 0,
              40 * len([1 FOR skill IN stack IF list_contains(tools, skill)]) // len(stack), 20)
           + if(len(titles) > 0 AND title <> '',
                20 * list_max([contains(lower(title), entry)::INT FOR entry IN titles]), 10)
           + if(len(levels) > 0 AND lower(seniority) NOT IN ('', 'unknown'),
                10 * list_contains(levels, lower(seniority))::INT, 5)
           + coalesce(15 * (salary_mid >= salary_floor_usd)::INT, 7)
           + if(len(places) > 0 AND location <> '',
                15 * list_max([(contains(lower(location), entry) OR lower(remote_type) = entry)::INT
                               FOR entry IN places]), 7) AS total,
           list_bool_or([contains(lower(description), entry) FOR entry IN phrases]) AS ruled_out
    FROM offers JOIN role_salary_basis USING (posting_key)
)
SELECT profile_id, posting_key,
       if(ruled_out, least(total, 20), total)::INT AS fit_score,
       CASE WHEN fit_score >= 75 THEN 'strong' WHEN fit_score >= 50 THEN 'possible' ELSE 'weak' END AS verdict
FROM points
