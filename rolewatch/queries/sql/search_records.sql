SELECT response_id, record_no::INT AS record_no, run_id, source, keyword, page,
       coalesce(record ->> if(source = 'adzuna', 'id', 'MatchedObjectId'), '') AS source_posting_id, record
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM search_pages)
