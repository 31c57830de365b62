WITH pay AS (
    SELECT posting_key, listing_id, ingested_at,
           try(raw_payload ->> '$.MatchedObjectDescriptor.PositionRemuneration[0].RateIntervalCode')
               IS NOT DISTINCT FROM 'PH' AS hourly,
           list_avg([salary_min, salary_max]) * if(hourly, 2080, 1) AS annual_mid
    FROM first_landed_rows
)
SELECT DISTINCT ON (posting_key) pay.*, salary_mid IS NULL AS recovered
FROM pay JOIN role_salary_basis USING (posting_key)
WHERE annual_mid BETWEEN 20000 AND 1000000
ORDER BY ingested_at DESC, listing_id
