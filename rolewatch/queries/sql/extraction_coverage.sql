SELECT source,
       count(*) AS roles,
       count(*) FILTER (is_enriched) AS enriched_roles,
       count(fit_score) AS scored_roles,
       avg(length(coalesce(description, ''))) AS avg_description_chars,
       avg(coalesce(n_skills, 0)) FILTER (is_enriched) AS avg_skills,
       avg((remote_type = 'unknown')::INT) FILTER (is_enriched) AS unknown_remote_share
FROM enrich_postings
LEFT JOIN latest_scores USING (posting_key)
LEFT JOIN (SELECT posting_key, count(*) AS n_skills FROM posting_skills GROUP BY ALL) USING (posting_key)
GROUP BY source
