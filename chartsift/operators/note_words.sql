-- Each word of the notes' sentences, with its place in the sentence.
SELECT store_id, "offset", ipp, sentence, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM {{note_sentences}}
