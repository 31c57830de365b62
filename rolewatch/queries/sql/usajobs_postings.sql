SELECT response_id, record_no, source, source_posting_id,
       coalesce(job ->> 'OrganizationName', '') AS company,
       coalesce(job ->> 'PositionTitle', '') AS title,
       coalesce(job ->> 'PositionLocationDisplay', '') AS location,
       coalesce(job ->> 'PositionURI', '') AS url,
       coalesce(job ->> '$.UserArea.Details.JobSummary', '') AS description,
       nullif(concat(location, ' ', job ->> 'PositionLocation') ILIKE '%remote%', false) AS remote,
       try_cast(job ->> '$.PositionRemuneration[0].MinimumRange' AS DOUBLE) AS salary_min,
       try_cast(job ->> '$.PositionRemuneration[0].MaximumRange' AS DOUBLE) AS salary_max,
       'USD' AS salary_currency,
       try_cast(job ->> 'PublicationStartDate' AS TIMESTAMPTZ) AS posted_at,
       record AS raw_payload
FROM (SELECT *, record -> 'MatchedObjectDescriptor' AS job FROM search_records)
WHERE source = 'usajobs'
