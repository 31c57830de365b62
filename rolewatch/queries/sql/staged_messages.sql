SELECT *, company_norm || '|' || title_norm || '|' || location_norm AS posting_key
FROM accepted_messages
WHERE company_norm <> '' AND title_norm <> ''
