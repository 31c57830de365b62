-- What landing keeps. The layout of raw_payload is open, and times without an offset need a UTC session.
WITH decoded AS (
    SELECT msg_partition, msg_offset, try(decode(msg_value)::JSON) AS message FROM posting_messages
), typed AS (
    SELECT *, json_transform(message, '{
        "source": "VARCHAR", "source_posting_id": "VARCHAR", "company": "VARCHAR", "title": "VARCHAR",
        "location": "VARCHAR", "url": "VARCHAR", "description": "VARCHAR", "remote": "BOOLEAN",
        "salary_min": "DOUBLE", "salary_max": "DOUBLE", "salary_currency": "VARCHAR",
        "posted_at": "TIMESTAMPTZ", "ingested_at": "TIMESTAMPTZ", "company_norm": "VARCHAR",
        "title_norm": "VARCHAR", "location_norm": "VARCHAR", "raw_payload": "VARCHAR"}') AS posting
    FROM decoded
    WHERE json_type(message) = 'OBJECT'
)
SELECT msg_partition, msg_offset, posting.*,
       list_sort([field FOR field IN json_keys(message)
                  IF field NOT IN json_keys(to_json(posting)) AND (message ->> field) IS NOT NULL]) AS extra_fields
FROM typed
WHERE posting.source || posting.source_posting_id || posting.location_norm IS NOT NULL
  AND posting.ingested_at IS NOT NULL
