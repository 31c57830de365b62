WITH pages AS (
    SELECT source, polled_at, failed, len(records) AS n_records, len(records) AS n_postings FROM search_pages
    UNION ALL
    SELECT source, polled_at, failed, len(records), coalesce(n_postings, 0)
    FROM board_pages
    LEFT JOIN (SELECT board_id, response_id, count(*) AS n_postings FROM board_records WHERE relevant GROUP BY ALL)
        USING (board_id, response_id)
)
SELECT source, polled_at, count(*) AS responses, count(*) FILTER (failed) AS failed,
       sum(n_records)::BIGINT AS records, sum(n_postings)::BIGINT AS postings
FROM pages
GROUP BY source, polled_at
