-- A row can be added only by the first build that sees it; later ones have a mark at least as high.
WITH landed AS (
    SELECT stage_postings.*, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS build_month
    FROM stage_postings JOIN job_postings USING (row_id)
), marks AS (
    SELECT build_month,
           max(max(ingested_at)) OVER (ORDER BY build_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS mark
    FROM landed
    GROUP BY build_month
)
SELECT DISTINCT ON (listing_id, ingested_at) landed.*
FROM landed JOIN marks USING (build_month)
WHERE mark IS NULL OR ingested_at > mark
ORDER BY row_id
