WITH changes AS (
    SELECT *, (title, location, salary_min, salary_max) AS terms,
           terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS changed
    FROM first_landed_rows
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS version
    FROM changes
)
SELECT listing_id, version::INT AS version_no, title, location, salary_min, salary_max,
       min(ingested_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
       count(*) AS n_snapshots
FROM numbered
GROUP BY listing_id, version, title, location, salary_min, salary_max
