WITH prefixes AS (
    SELECT DISTINCT value AS prefix, regexp_extract_all(lower(value), '[\p{L}\p{N}]+') AS terms
    FROM keyword_rules
    WHERE kind = 'prefix' AND negated IS NOT TRUE
)
SELECT prefix, store_id, "offset", arg_min(word, place) AS matched_word, sentence
FROM prefixes JOIN {{note_words}} ON starts_with(word, terms[1])
WHERE len(terms) = 1
GROUP BY ALL
