SELECT board_id, response_id, record_no::INT AS record_no, source, company,
       coalesce(record ->> if(source = 'ats:lever', 'text', 'title'), '') AS title,
       regexp_matches(' ' || lower(title) || ' ', 'analyt|data engineer|data analyst|business intelligence| bi ')
           AS relevant,
       record
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM board_pages)
