SELECT posting_key, skill
FROM (SELECT posting_key, trim(unnest(skills), ' ') AS skill FROM latest_extractions)
WHERE skill <> ''
