"""Second statements of corpus queries in DuckDB's SQL, which the tests compare them with."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([words[place : place + 12] FOR place IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded WHERE NOT is_item
), onward AS (
    SELECT row_no, start, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS next_words
    FROM places
), passages AS (
    SELECT row_no, start, size, next_words[: size] AS passage FROM onward, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_no, len(list_distinct(flatten(list(range(start, start + size))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids
    FROM passages JOIN windows USING (size, passage) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

WORD_TOTALS = r"""
SELECT source, lang, count(*) AS n_docs,
    sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS n_tokens
FROM documents GROUP BY source, lang
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
), worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM worded
), combinations AS (
    SELECT part, failed, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS bad
    FROM judged GROUP BY part, failed
), fates AS (
    SELECT *, length(regexp_extract(filter_order, '^[^.' || failed || ']*')) + 1 AS removed_at FROM combinations, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step, good, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step, bad, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place : place + 4])::INT + 1]
        FOR place IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM payloads
"""
