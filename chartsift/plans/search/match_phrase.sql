SELECT phrase, store_id, "offset", sentence
FROM {{phrase_moves}} JOIN {{note_sentences}} USING (store_id, "offset")
WHERE moves = 0
