-- Every request that a run could make, less those after an empty page of its keyword or after a failure.
WITH searches(source, max_pages, keywords) AS (
    VALUES
        ('adzuna', 3, ['analytics engineer', 'data engineer', 'senior data analyst', 'product analyst', 'bi analyst']),
        ('usajobs', 2, ['analytics engineer', 'data engineer', 'data analyst', 'business intelligence'])
), possible AS (
    SELECT *, list_position(keywords, keyword) AS keyword_no, unnest(generate_series(1, max_pages))::INT AS page
    FROM (
        SELECT *, unnest(keywords) AS keyword
        FROM (SELECT DISTINCT run_id, source FROM search_responses) JOIN searches USING (source)
    )
), answers AS (
    SELECT DISTINCT ON (run_id, source, keyword, page) * FROM parsed_searches ORDER BY response_id
), answered AS (
    SELECT run_id, source, keyword_no, keyword, page, response_id, coalesce(len(records), 0) AS published,
           CASE WHEN failed THEN 'failed' WHEN published > 0 THEN 'records' ELSE 'empty' END AS outcome
    FROM possible LEFT JOIN answers USING (run_id, source, keyword, page)
), before_empty_page AS (
    SELECT *
    FROM answered
    QUALIFY count(*) FILTER (outcome = 'empty') OVER (
        PARTITION BY run_id, source, keyword ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT run_id, source, (row_number() OVER run)::INT AS request_no, keyword, page, response_id, outcome, published
FROM before_empty_page
WINDOW run AS (PARTITION BY run_id, source ORDER BY keyword_no, page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (outcome = 'failed') OVER run = 0
