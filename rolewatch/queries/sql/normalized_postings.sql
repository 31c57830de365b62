-- The postings of all sources. An X on both sides of every other sign marks where whole words end.
WITH united AS (
    SELECT adzuna_postings.*, polled_at AS ingested_at
    FROM adzuna_postings JOIN search_responses USING (response_id)
    UNION ALL BY NAME
    SELECT usajobs_postings.*, polled_at AS ingested_at
    FROM usajobs_postings JOIN search_responses USING (response_id)
    UNION ALL BY NAME
    SELECT board_postings.*, polled_at AS ingested_at FROM board_postings JOIN board_responses USING (response_id)
), marked AS (
    SELECT *, ['X' || regexp_replace(lower(text), '[^\pL\pN_]', 'X\0X', 'g') || 'X'
               FOR text IN [company, title]] AS texts
    FROM united
), slugged AS (
    SELECT * EXCLUDE (texts), [trim(regexp_replace(text, '[^a-z0-9]+', '-', 'g'), '-') FOR text IN [
        regexp_replace(texts[1], 'X(inc|llc|ltd|corp|co|the|company)X', ' ', 'g'),
        regexp_replace(texts[2], 'X(sr|snr|senior|jr|junior|staff|lead|principal|i|ii|iii|iv|v|'
                       || 'remote|hybrid|onsite|contract|(full|part)(X[- ]X)?time)X', ' ', 'g'),
        if(location ILIKE '%remote%', 'remote', lower(location))]] AS slugs
    FROM marked
)
SELECT * EXCLUDE (slugs), slugs[1] AS company_norm, slugs[2] AS title_norm, slugs[3] AS location_norm
FROM slugged
