WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[k:k + 4], ' ') FOR k IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
), named AS (
    SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS group_size
FROM sets JOIN named USING (doc_id)
