SELECT *
FROM (
    SELECT DISTINCT alias, canonical,
           CASE WHEN (alias <> '' AND canonical <> '') IS NOT TRUE THEN 'incomplete'
                WHEN canonical <> ANY (SELECT canonical FROM skill_aliases WHERE lower(alias) = lower(own.alias))
                    THEN 'ambiguous'
                WHEN canonical <> ANY (SELECT canonical FROM skill_aliases WHERE lower(alias) = lower(own.canonical))
                    THEN 'chained'
                WHEN lower(alias) NOT IN (SELECT lower(skill) FROM skill_mentions) THEN 'unused' END AS finding,
           (SELECT count(DISTINCT posting_key) FROM skill_mentions WHERE lower(skill) = lower(alias)) AS roles
    FROM skill_aliases AS own
)
WHERE finding IS NOT NULL
