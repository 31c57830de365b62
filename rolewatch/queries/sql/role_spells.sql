WITH gaps AS (
    SELECT *, ingested_at > lag(ingested_at) OVER in_order + INTERVAL 36 HOUR AS after_gap
    FROM first_landed_rows
    WINDOW in_order AS (PARTITION BY posting_key ORDER BY ingested_at)
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (after_gap) OVER (PARTITION BY posting_key ORDER BY ingested_at) AS spell,
           ingested_at = min(ingested_at) OVER (PARTITION BY posting_key, listing_id) AS is_debut
    FROM gaps
)
SELECT posting_key, spell::INT AS spell_no,
       min(ingested_at) AS started_at,
       max(ingested_at) AS ended_at,
       count(*) AS n_snapshots,
       count(DISTINCT listing_id) AS n_listings,
       count(*) FILTER (is_debut) AS new_listings,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY posting_key ORDER BY spell)))
           / 3600e6 AS gap_hours
FROM numbered
GROUP BY posting_key, spell
