WITH known AS (SELECT unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{N}]+')) AS term FROM keyword_codes)
SELECT word, count(*) AS occurrences, count(DISTINCT (store_id, "offset")) AS sentences,
       count(DISTINCT store_id) AS documents, count(DISTINCT ipp) AS patients,
       word IN (SELECT term FROM known) AS in_dictionary
FROM {{note_words}}
GROUP BY word
