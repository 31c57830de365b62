WITH counts(mart, row_count, filled) AS (
    SELECT 'posting_lifecycle', (SELECT count(*) FROM build_posting_lifecycle), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM build_posting_lifecycle) AS filled
    UNION ALL
    SELECT 'skill_demand', (SELECT count(*) FROM build_skill_demand), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM build_skill_demand) AS filled
    UNION ALL
    SELECT 'active_matches', (SELECT count(*) FROM build_active_matches), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM build_active_matches) AS filled
    UNION ALL
    SELECT 'salary_benchmarks', (SELECT count(*) FROM salary_benchmarks), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM salary_benchmarks) AS filled
    UNION ALL
    SELECT 'market_trends', (SELECT count(*) FROM market_trends), to_json(filled)
    FROM (SELECT count(COLUMNS(* EXCLUDE (sources))) FROM market_trends) AS filled
)
SELECT mart, column_name, row_count, (filled ->> column_name)::BIGINT AS non_null
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counts)
