SELECT posting_key,
       CASE md5(prompt)[1] WHEN '0' THEN 3 WHEN '1' THEN 3 WHEN '2' THEN 2 ELSE 1 END AS attempts,
       md5(prompt)[1] <> '0' AS succeeded,
       if(succeeded, md5(prompt), NULL) AS reply
FROM extraction_requests
