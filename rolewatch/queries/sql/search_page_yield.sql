WITH before_empty_page AS (
    SELECT *
    FROM parsed_searches
    QUALIFY count(*) FILTER (NOT failed AND len(records) = 0) OVER (
        PARTITION BY run_id, source, keyword ORDER BY response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), pages_read AS (
    SELECT *
    FROM before_empty_page
    QUALIFY count(*) FILTER (failed) OVER (
        PARTITION BY run_id, source ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), sightings AS (
    SELECT *, record ->> if(source = 'adzuna', 'id', 'MatchedObjectId') AS id
    FROM (SELECT response_id, run_id, source, keyword, page, unnest(records) AS record FROM pages_read)
), first_sightings AS (
    SELECT response_id, count(DISTINCT (keyword, page)) OVER (PARTITION BY run_id, source, id) AS places
    FROM sightings
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, source, id ORDER BY response_id) = 1
), gains AS (
    SELECT response_id, count(*) AS n_new, count(*) FILTER (places = 1) AS n_sole FROM first_sightings GROUP BY ALL
)
SELECT source, keyword, page, count(*) AS requests, count(*) FILTER (failed) AS failed,
       coalesce(sum(len(records)), 0)::BIGINT AS records,
       coalesce(sum(n_new), 0)::BIGINT AS new_listings,
       coalesce(sum(n_sole), 0)::BIGINT AS sole_listings,
       page > if(source = 'adzuna', 3, 2) AS beyond_default
FROM pages_read LEFT JOIN gains USING (response_id)
GROUP BY source, keyword, page
