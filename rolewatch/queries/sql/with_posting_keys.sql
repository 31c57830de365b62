SELECT source || ':' || source_posting_id AS listing_id, company, title, location,
       company_norm, title_norm, location_norm,
       concat_ws('|', company_norm, title_norm, location_norm) AS posting_key
FROM normalized_postings
