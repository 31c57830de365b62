WITH checked(relation, key, fields) AS (
    SELECT 'stage_postings', NULL, to_json(struct_pack(posting_key, listing_id, source)) FROM stage_postings
    UNION ALL
    SELECT 'posting_snapshots', 'snapshot_id', to_json(struct_pack(snapshot_id, posting_key))
    FROM posting_snapshots
    UNION ALL
    SELECT 'resolve_postings', 'posting_key', to_json(struct_pack(posting_key)) FROM resolve_postings
    UNION ALL
    SELECT 'role_lifecycle', 'posting_key', to_json(struct_pack(posting_key, first_seen, last_seen, repost_count))
    FROM role_lifecycle
    UNION ALL
    SELECT 'enrich_postings', 'posting_key', to_json(struct_pack(posting_key, remote_type)) FROM enrich_postings
    UNION ALL
    SELECT 'posting_skills', NULL, to_json(struct_pack(posting_key, skill)) FROM posting_skills
    UNION ALL
    SELECT 'posting_lifecycle', 'posting_key', to_json(struct_pack(posting_key, is_active, ghost_suspected))
    FROM build_posting_lifecycle
    UNION ALL
    SELECT 'market_trends', 'snapshot_date', to_json(struct_pack(snapshot_date)) FROM market_trends
    UNION ALL
    SELECT 'salary_benchmarks', NULL, to_json(struct_pack(role_category)) FROM salary_benchmarks
    UNION ALL
    SELECT 'skill_demand', 'skill', to_json(struct_pack(skill)) FROM build_skill_demand
    UNION ALL
    SELECT 'active_matches', 'posting_key', to_json(struct_pack(posting_key, fit_score))
    FROM build_active_matches
), frequencies AS (
    SELECT relation, key, column_name, fields ->> column_name AS field_value, count(*) AS n
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM checked)
    GROUP BY ALL
)
SELECT relation, column_name, check_name,
       sum(n)::BIGINT AS row_count,
       sum(if(check_name = 'unique', (field_value IS NOT NULL AND n > 1)::INT, if(field_value IS NULL, n, 0)))
           ::BIGINT AS violations,
       violations = 0 AS passed
FROM (
    SELECT *, unnest(if(column_name = key, ['not_null', 'unique'], ['not_null'])) AS check_name
    FROM frequencies
)
GROUP BY relation, column_name, check_name
