WITH then_read AS (
    SELECT DISTINCT ON (posting_key) *
    FROM first_landed_rows JOIN latest_extractions USING (posting_key)
    WHERE ingested_at <= extracted_at
    ORDER BY ingested_at DESC, listing_id
), now_shown AS (
    SELECT DISTINCT ON (posting_key) * FROM first_landed_rows ORDER BY ingested_at DESC, listing_id
)
SELECT posting_key, extracted_at,
       then_read.ingested_at AS read_snapshot_at,
       now_shown.ingested_at AS last_snapshot_at,
       then_read.listing_id = now_shown.listing_id AS same_listing
FROM then_read JOIN now_shown USING (posting_key)
WHERE coalesce(then_read.description, '') <> coalesce(now_shown.description, '')
