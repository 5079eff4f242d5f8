WITH sentences AS (FROM {{note_sentences}}),
keywords AS (FROM {{plain_keywords}}),
folding AS (
    SELECT text,
           regexp_extract_all(replace(replace(strip_accents(lower(text)), 'œ', 'oe'), 'æ', 'ae'), '[\p{L}\p{N}]+') AS folded
    FROM (SELECT sentence AS text FROM sentences UNION SELECT keyword FROM keywords)
)
SELECT k.keyword, s.store_id, s."offset", NOT list_has_all(s.words, k.terms) AS only_folded, s.sentence
FROM (SELECT *, unnest(list_distinct(folded)) AS word FROM sentences JOIN folding ON text = sentence) s
JOIN (FROM keywords JOIN folding ON text = keyword) k ON s.word = k.folded[1]
WHERE list_has_all(s.folded, k.folded)
