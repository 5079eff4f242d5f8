WITH texts AS (
    SELECT 'document' AS side, doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT 'item', NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT side, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, doc_id, item, n, len(words) AS n_words, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[k:k + n - 1], ' ') FOR k IN range(1, len(words) - n + 2)]) AS content
    FROM worded, lengths
), hits AS (
    SELECT found.doc_id, sought.item, unnest(range(found.start, found.start + found.n)) AS word
    FROM windows found JOIN windows sought USING (content)
    WHERE found.side = 'document' AND sought.side = 'item' AND sought.n = least(sought.n_words, 13)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE side = 'document'
