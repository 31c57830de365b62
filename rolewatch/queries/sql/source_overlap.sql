WITH debuts AS (
    SELECT posting_key, source, min(ingested_at)::DATE AS debut,
           count(*) OVER (PARTITION BY source) AS source_roles
    FROM first_landed_rows
    GROUP BY posting_key, source
)
SELECT a.source AS source_a, b.source AS source_b,
       count(*) AS shared_roles,
       count(*) / max(a.source_roles) AS share_of_a,
       count(*) FILTER (a.debut < b.debut) AS a_first,
       count(*) FILTER (a.debut = b.debut) AS same_day
FROM debuts AS a JOIN debuts AS b ON a.posting_key = b.posting_key AND a.source <> b.source
GROUP BY ALL
