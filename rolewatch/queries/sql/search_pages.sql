WITH before_empty_page AS (
    SELECT *
    FROM parsed_searches
    WHERE page <= if(source = 'adzuna', 3, 2)
    QUALIFY count(*) FILTER (NOT failed AND len(records) = 0) OVER (
        PARTITION BY run_id, source, keyword ORDER BY response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT *
FROM before_empty_page
QUALIFY count(*) FILTER (failed) OVER (
    PARTITION BY run_id, source ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
