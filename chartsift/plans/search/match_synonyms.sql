WITH applying AS (
    SELECT keyword, regexp_extract_all(lower(synonym), '[\p{L}\p{N}]+') AS wanted
    FROM {{plain_keywords}} JOIN term_synonyms ON terms = regexp_extract_all(lower(term), '[\p{L}\p{N}]+')
),
found AS (
    SELECT keyword, store_id, "offset", false AS by_synonym, sentence FROM {{keyword_hits}}
    UNION ALL
    SELECT keyword, store_id, "offset", true, sentence
    FROM applying
    JOIN (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {{note_sentences}})
        ON word = wanted[1]
    WHERE words[place:place + len(wanted) - 1] = wanted
)
SELECT keyword, store_id, "offset", bool_and(by_synonym) AS by_synonym, sentence FROM found GROUP BY ALL
