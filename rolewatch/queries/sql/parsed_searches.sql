-- Every response of the two search services, whether or not a run would read it.
SELECT *, try(body::JSON) AS document,
       (status < 400 AND json_type(document) = 'OBJECT') IS NOT TRUE AS failed,
       if(failed, [], if(source = 'adzuna', document -> '$.results[*]',
                         document -> '$.SearchResult.SearchResultItems[*]')) AS records
FROM search_responses
WHERE source IN ('adzuna', 'usajobs')
