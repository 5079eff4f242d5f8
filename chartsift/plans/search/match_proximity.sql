SELECT phrase, distance, store_id, "offset", moves, sentence
FROM {{phrase_moves}}
JOIN (SELECT DISTINCT value AS phrase, distance FROM keyword_rules WHERE kind = 'phrase' AND distance > 0) USING (phrase)
JOIN {{note_sentences}} USING (store_id, "offset")
WHERE moves <= distance
