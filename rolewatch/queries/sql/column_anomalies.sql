WITH cells AS (
    SELECT source, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
           unnest(['company', 'title', 'location', 'url', 'description', 'remote', 'salary_min', 'salary_max',
                   'posted_at', 'company_norm', 'title_norm', 'location_norm']) AS column_name,
           unnest([company, title, location, url, description, remote::VARCHAR, salary_min::VARCHAR,
                   salary_max::VARCHAR, posted_at::VARCHAR, company_norm, title_norm, location_norm]) AS cell
    FROM job_postings
), daily AS (
    SELECT source, ingest_date, column_name, count(*) AS n_rows,
           count(*) FILTER (coalesce(cell, '') = '') AS missing, missing / n_rows AS missing_share
    FROM cells
    GROUP BY source, ingest_date, column_name
), baselines AS (
    SELECT today.source, today.ingest_date, today.column_name,
           count(DISTINCT earlier.missing_share) = 1 AS is_steady,
           if(is_steady, min(earlier.missing_share), avg(earlier.missing_share)) AS baseline_mean,
           if(is_steady, 0, stddev_samp(earlier.missing_share)) AS baseline_sd
    FROM daily AS today JOIN daily AS earlier USING (source, column_name)
    WHERE today.ingest_date - earlier.ingest_date BETWEEN 1 AND 14
    GROUP BY today.source, today.ingest_date, today.column_name
    HAVING count(*) >= 7
)
SELECT daily.*, baseline_mean, baseline_sd,
       coalesce(abs(missing_share - baseline_mean) > 3 * baseline_sd, false) AS anomaly
FROM daily LEFT JOIN baselines USING (source, ingest_date, column_name)
