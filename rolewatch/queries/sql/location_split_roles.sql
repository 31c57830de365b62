SELECT company_norm, title_norm,
       count(DISTINCT location_norm) AS n_roles,
       list_sort(list(DISTINCT location_norm)) AS locations,
       count(DISTINCT listing_id) AS n_listings,
       min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen,
       last_seen >= (SELECT max(ingested_at) FROM first_landed_rows) - INTERVAL 36 HOUR AS is_active
FROM first_landed_rows
GROUP BY company_norm, title_norm
HAVING n_roles >= 2
