SELECT board_id, response_id, record_no, source,
       coalesce(record ->> 'id', '') AS source_posting_id, company, title,
       coalesce(record ->> location_at, '') AS location,
       coalesce(nullif(record ->> url_at[1], ''), record ->> url_at[-1], '') AS url,
       coalesce(nullif(record ->> text_at[1], ''), record ->> text_at[-1], '') AS description,
       if(source = 'ats:ashby', try_cast(record ->> 'isRemote' AS BOOLEAN),
          nullif(location ILIKE '%remote%', false)) AS remote,
       NULL::DOUBLE AS salary_min, NULL::DOUBLE AS salary_max, NULL::VARCHAR AS salary_currency,
       if(source = 'ats:lever', make_timestamptz(1000 * try_cast(record ->> time_at AS BIGINT)),
          try_cast(record ->> time_at AS TIMESTAMPTZ)) AS posted_at,
       record AS raw_payload
FROM board_records
JOIN (VALUES
    ('ats:greenhouse', '$.location.name', ['absolute_url'], ['content'], 'updated_at'),
    ('ats:lever', '$.categories.location', ['hostedUrl'], ['descriptionPlain', 'description'], 'createdAt'),
    ('ats:ashby', 'location', ['jobUrl', 'applyUrl'], ['descriptionPlain', 'descriptionHtml'], 'publishedAt')
) AS fields(source, location_at, url_at, text_at, time_at) USING (source)
WHERE relevant
