-- Every reading of every graded keyword is listed, as the phrases that a sentence must have.
WITH RECURSIVE graded AS (
    SELECT keyword || ' de grade ' || grade AS keyword, terms || ['de', 'grade', grade] AS terms
    FROM {{plain_keywords}}, (VALUES ('3'), ('4')) grades(grade)
),
parts AS (
    SELECT regexp_extract_all(lower(term), '[\p{L}\p{N}]+') AS run,
           regexp_extract_all(lower(synonym), '[\p{L}\p{N}]+') AS phrase, 1 AS cost
    FROM term_synonyms
    WHERE len(run) > 0 AND len(phrase) > 0
    UNION
    SELECT [word], [word], 0 FROM (SELECT unnest(terms) AS word FROM graded)
),
readings AS (
    SELECT keyword, terms AS rest, []::VARCHAR[][] AS phrases, 0 AS replaced FROM graded
    UNION ALL
    SELECT keyword, rest[len(run) + 1:], list_append(phrases, phrase), replaced + cost
    FROM readings JOIN parts ON rest[1] = run[1] AND rest[:len(run)] = run
)
SELECT keyword, store_id, "offset", min(replaced) AS replacements, sentence
FROM readings JOIN (SELECT *, unnest(list_distinct(words)) AS word FROM {{note_sentences}}) ON word = phrases[1][1]
WHERE len(rest) = 0 AND list_bool_and(list_transform(
    phrases, lambda phrase: contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(phrase, ' ') || ' ')
))
GROUP BY ALL
