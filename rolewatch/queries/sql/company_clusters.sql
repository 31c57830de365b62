WITH RECURSIVE companies AS (
    SELECT company_norm, count(DISTINCT posting_key) AS roles FROM stage_postings GROUP BY company_norm
), typos AS MATERIALIZED (
    SELECT a.company_norm AS here, b.company_norm AS there
    FROM companies AS a
    JOIN companies AS b ON abs(length(a.company_norm) - length(b.company_norm)) <= 1
    WHERE least(length(here), length(there)) >= 8 AND levenshtein(here, there) BETWEEN 1 AND 4
      -- levenshtein counts bytes, so the names are compared again with one character cut out
      AND list_bool_or([left(here, cut) = left(there, cut) AND (
              substring(here, cut + 2) IN (substring(there, cut + 1), substring(there, cut + 2))
              OR substring(here, cut + 1) = substring(there, cut + 2)
          ) FOR cut IN range(length(here) + 1)])
), reachable(company_norm, spelling) AS (
    SELECT company_norm, company_norm FROM companies
    UNION
    SELECT company_norm, there FROM reachable JOIN typos ON spelling = here
)
SELECT own.company_norm, own.roles,
       first(spelling ORDER BY other.roles DESC, spelling) AS employer,
       count(*) AS spellings
FROM companies AS own
JOIN reachable USING (company_norm)
JOIN companies AS other ON other.company_norm = spelling
GROUP BY ALL
