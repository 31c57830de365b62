WITH scored AS (
    SELECT source, remote_type, fit_score
    FROM enrich_postings JOIN latest_scores USING (posting_key)
    WHERE fit_score BETWEEN 0 AND 100
), modes AS (
    SELECT DISTINCT ON (source, remote_type) source, remote_type, fit_score AS modal_fit
    FROM scored
    GROUP BY source, remote_type, fit_score
    ORDER BY count(*) DESC, fit_score DESC
)
SELECT source, remote_type, count(*) AS roles, avg(fit_score) AS avg_fit, max(fit_score) AS max_fit, modal_fit,
       count(*) FILTER (fit_score = modal_fit) AS at_modal, count(*) FILTER (fit_score > modal_fit) AS above_modal
FROM scored JOIN modes USING (source, remote_type)
GROUP BY source, remote_type, modal_fit
