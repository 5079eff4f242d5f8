-- The sentences of the notes that have a text.
SELECT * FROM {{all_sentences}} WHERE source = 'CR' AND sentence IS NOT NULL
