WITH on_market AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS market_size
    FROM (SELECT DISTINCT posting_key, date_trunc('week', ingested_at)::DATE AS week_start FROM first_landed_rows)
), weekly AS (
    SELECT week_start, skill, count(*) AS postings, count(*) / max(market_size) AS market_share
    FROM on_market JOIN posting_skills USING (posting_key)
    GROUP BY ALL
)
SELECT weekly.*, weekly.postings - coalesce(earlier.postings, 0) AS postings_change
FROM weekly
LEFT JOIN weekly AS earlier ON earlier.skill = weekly.skill AND earlier.week_start = weekly.week_start - 7
