-- The least moves of each phrase of the rule table in each sentence, by trying every choice of occurrences.
WITH RECURSIVE
occurrences AS MATERIALIZED (SELECT store_id, "offset", word, place FROM {{note_words}}),
phrases AS (
    SELECT DISTINCT value AS phrase, regexp_extract_all(lower(value), '[\p{L}\p{N}]+') AS terms
    FROM keyword_rules
    WHERE kind = 'phrase'
),
choices AS (
    SELECT phrase, terms, store_id, "offset", [place] AS places FROM phrases JOIN occurrences ON word = terms[1]
    UNION ALL
    SELECT c.phrase, c.terms, c.store_id, c."offset", list_append(c.places, o.place)
    FROM choices c
    JOIN occurrences o ON o.store_id = c.store_id AND o."offset" = c."offset" AND o.word = c.terms[len(c.places) + 1]
    WHERE NOT list_contains(c.places, o.place)
)
SELECT phrase, store_id, "offset", min(list_max(shifts) - list_min(shifts))::INT AS moves
FROM (SELECT *, list_transform(places, lambda p, i: p - i) AS shifts FROM choices WHERE len(places) = len(terms))
GROUP BY ALL
