-- The words of all notes, counted in full before and after the feed.
WITH notes AS (
    SELECT store_id, unnest(phrases) AS phrase, false AS later FROM clinical_docs WHERE source = 'CR'
    UNION ALL
    SELECT store_id, unnest(phrases), true FROM {{changed_documents}} WHERE source = 'CR'
),
words AS (SELECT store_id, later, unnest(regexp_extract_all(lower(phrase.texte), '[\p{L}\p{N}]+')) AS word FROM notes)
SELECT word,
       count(*) FILTER (NOT later) AS occurrences_before, count(*) FILTER (later) AS occurrences_after,
       count(DISTINCT store_id) FILTER (NOT later) AS documents_before,
       count(DISTINCT store_id) FILTER (later) AS documents_after
FROM words
GROUP BY word
