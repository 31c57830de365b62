WITH polled AS (
    SELECT company_boards.*, count(response_id) AS polls, count(*) FILTER (failed) AS failed,
           max(polled_at) FILTER (NOT failed) AS last_answer_at
    FROM company_boards LEFT JOIN board_pages USING (board_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN (ats IN ('greenhouse', 'lever', 'ashby') AND slug <> '') IS NOT TRUE THEN 'unusable'
            WHEN row_number() OVER (PARTITION BY ats, slug ORDER BY board_id) > 1 THEN 'duplicate'
            WHEN polls = 0 THEN 'never polled'
            WHEN last_answer_at IS NULL THEN 'dead'
            WHEN failed > 0 THEN 'flaky'
            ELSE 'healthy' END AS finding
FROM polled
