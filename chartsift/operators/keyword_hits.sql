-- Each plain keyword with each sentence that has all its words.
WITH found AS (
    SELECT keyword, terms, store_id, "offset"
    FROM {{note_words}} JOIN (SELECT *, unnest(terms) AS word FROM {{plain_keywords}}) USING (word)
    GROUP BY ALL
    HAVING count(DISTINCT word) = len(list_distinct(terms))
)
SELECT * FROM found JOIN {{note_sentences}} USING (store_id, "offset")
