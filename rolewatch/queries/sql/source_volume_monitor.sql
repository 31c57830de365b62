WITH landed AS (
    SELECT source, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
           epoch_us(loaded_at) - epoch_us(ingested_at) > 4 * 3600e6 AS is_late
    FROM job_postings
), calendar AS (
    SELECT source, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ingest_date
    FROM (
        SELECT source, min(ingest_date) AS first_day, max(max(ingest_date)) OVER () AS last_day
        FROM landed
        GROUP BY source
    )
), daily AS (
    SELECT source, ingest_date, count(is_late) AS n_rows, count(*) FILTER (is_late) AS late_rows
    FROM calendar LEFT JOIN landed USING (source, ingest_date)
    GROUP BY ALL
)
SELECT *,
       if(count(*) OVER week_before = 7, sum(n_rows) OVER week_before / 7, NULL) AS baseline,
       coalesce(n_rows < baseline / 2, false) AS volume_drop
FROM daily
WINDOW week_before AS (PARTITION BY source ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
