WITH RECURSIVE listed AS (
    SELECT DISTINCT posting_key, listing_id, source_posting_id FROM first_landed_rows
), reachable(posting_key, other_key) AS (
    SELECT posting_key, posting_key FROM listed
    UNION
    SELECT reachable.posting_key, there.posting_key
    FROM reachable
    JOIN listed AS here ON here.posting_key = other_key AND here.source_posting_id <> ''
    JOIN listed AS there USING (listing_id)
), members AS (
    SELECT posting_key, min(other_key) AS cluster_key FROM reachable GROUP BY posting_key
)
SELECT DISTINCT posting_key, cluster_key,
       count(DISTINCT posting_key) OVER (PARTITION BY cluster_key) AS cluster_roles,
       count(DISTINCT listing_id) OVER (PARTITION BY cluster_key) AS cluster_listings
FROM members JOIN listed USING (posting_key)
