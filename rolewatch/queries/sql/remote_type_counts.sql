SELECT remote_type, count(*) AS n FROM enrich_postings GROUP BY ALL
