SELECT board_id, response_id, polled_at, 'ats:' || ats AS source, coalesce(name, '') AS company,
       try(body::JSON) AS document,
       (status < 400 AND json_type(document) = if(ats = 'lever', 'ARRAY', 'OBJECT')) IS NOT TRUE AS failed,
       if(failed, [], if(ats = 'lever', document -> '$[*]', document -> '$.jobs[*]')) AS records
FROM company_boards JOIN board_responses USING (ats, slug)
WHERE ats IN ('greenhouse', 'lever', 'ashby') AND slug <> ''
