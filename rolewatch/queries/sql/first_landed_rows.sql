-- The staged row that stands for each listing and poll.
SELECT *
FROM stage_postings
WHERE row_id IN (SELECT min(row_id) FROM stage_postings GROUP BY listing_id, ingested_at)
