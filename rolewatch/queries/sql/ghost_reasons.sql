SELECT if(repost_count >= 2, 'Reposted 2+ times', 'Open 60+ days') AS reason, count(*) AS jobs
FROM build_posting_lifecycle
WHERE ghost_suspected
GROUP BY reason
