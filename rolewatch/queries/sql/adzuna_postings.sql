SELECT response_id, record_no, source, source_posting_id,
       coalesce(record ->> '$.company.display_name', '') AS company,
       coalesce(record ->> 'title', '') AS title,
       coalesce(record ->> '$.location.display_name', '') AS location,
       coalesce(record ->> 'redirect_url', '') AS url,
       coalesce(record ->> 'description', '') AS description,
       nullif(title ILIKE '%remote%' OR location ILIKE '%remote%', false) AS remote,
       try_cast(record ->> 'salary_min' AS DOUBLE) AS salary_min,
       try_cast(record ->> 'salary_max' AS DOUBLE) AS salary_max,
       'USD' AS salary_currency,
       try_cast(record ->> 'created' AS TIMESTAMPTZ) AS posted_at,
       record AS raw_payload
FROM search_records
WHERE source = 'adzuna'
