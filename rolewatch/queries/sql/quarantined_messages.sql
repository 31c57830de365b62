SELECT msg_partition, msg_offset, published_at,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no value'
            WHEN try(decode(msg_value)) IS NULL THEN 'not UTF-8'
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
            WHEN (message ->> 'source') IS NULL THEN 'no source'
            WHEN (message ->> 'source_posting_id') IS NULL THEN 'no source_posting_id'
            WHEN (message ->> 'location_norm') IS NULL THEN 'no location_norm'
            ELSE 'no readable ingested_at' END AS reject_reason
FROM (SELECT *, try(decode(msg_value)::JSON) AS message FROM posting_messages)
ANTI JOIN accepted_messages USING (msg_partition, msg_offset)
