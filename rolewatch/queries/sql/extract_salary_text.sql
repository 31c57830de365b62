WITH found AS (
    SELECT posting_key, source,
           regexp_extract_all(description, '\$\d+(,\d{3})*[kK]? *(-|–|to) *\$\d+(,\d{3})*[kK]?') AS ranges
    FROM resolve_postings
    WHERE salary_min IS NULL AND salary_max IS NULL
), amounts AS (
    SELECT posting_key, source, range_no,
           [replace(replace(amount, ',', ''), 'k', '000')::DOUBLE
            FOR amount IN regexp_extract_all(lower(written), '[\d,]+k?')] AS ends
    FROM (SELECT *, unnest(ranges) AS written, generate_subscripts(ranges, 1) AS range_no FROM found)
)
SELECT DISTINCT ON (posting_key)
       posting_key, source, ends[1] AS text_min, ends[2] AS text_max, list_avg(ends) AS salary_mid
FROM amounts
WHERE salary_mid BETWEEN 20000 AND 1000000
ORDER BY range_no
