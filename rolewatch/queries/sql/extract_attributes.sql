-- Lower-cased text has no capitals, so an X on both sides of every other sign marks where terms may end.
WITH marked AS (
    SELECT posting_key,
           'X' || regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]', 'X\0X', 'g') || 'X' AS heading,
           'X' || regexp_replace(
               lower(concat(title, chr(10), location, chr(10), substring(description, 1, 8000))),
               '[^a-z0-9]', 'X\0X', 'g') || 'X' AS whole
    FROM resolve_postings
    WHERE description <> ''
), terms AS (
    SELECT canonical, 'X' || regexp_replace(lower(spelling), '[^a-z0-9]', 'X\0X', 'g') || 'X' AS term
    FROM (SELECT canonical, unnest([alias, canonical]) AS spelling FROM skill_aliases)
    WHERE canonical <> '' AND spelling <> ''
), named AS (
    SELECT posting_key, list_sort(list(DISTINCT canonical)) AS skills
    FROM marked JOIN terms ON contains(whole, term)
    GROUP BY posting_key
)
SELECT posting_key,
       coalesce(skills, []) AS skills,
       CASE WHEN contains(heading, 'XmanagerX') THEN 'manager'
            WHEN contains(heading, 'XleadX') THEN 'lead'
            WHEN regexp_matches(heading, 'X(staff|principal)X') THEN 'staff'
            WHEN regexp_matches(heading, 'X(senior|sr|snr)X') THEN 'senior'
            WHEN regexp_matches(heading, 'X(junior|jr)X') THEN 'junior'
            ELSE 'unknown' END AS seniority,
       CASE WHEN contains(whole, 'XhybridX') THEN 'hybrid'
            WHEN contains(whole, 'XremoteX') THEN 'remote'
            WHEN regexp_matches(whole, 'Xon(X-X)?siteX') THEN 'onsite'
            ELSE 'unknown' END AS remote_type,
       CASE WHEN contains(heading, 'XanalyticsX XengineerX') THEN 'Analytics Engineer'
            WHEN contains(heading, 'XdataX XengineerX') THEN 'Data Engineer'
            WHEN contains(heading, 'XdataX XanalystX') THEN 'Data Analyst'
            WHEN regexp_matches(heading, 'X(bi|businessX Xintelligence)X') THEN 'BI'
            WHEN contains(heading, 'XdataX XscientistX') THEN 'Data Scientist'
            WHEN regexp_matches(heading, 'X(mlX Xengineer|machineX Xlearning)X') THEN 'ML Engineer'
            ELSE 'Other' END AS role_category,
       list_min(regexp_extract_all(whole, 'X(\d\d?)(X\+X)?X XyearsX', 1)::INT[]) AS min_years_experience
FROM marked LEFT JOIN named USING (posting_key)
