SELECT keyword, store_id, "offset", id, patient_ipp, sentence, source, type
FROM (SELECT *, unnest(list_distinct(words)) AS word FROM {{all_sentences}}) JOIN {{plain_keywords}} ON word = terms[1]
WHERE list_has_all(words, terms)
  AND source IN ('CR', 'Fiche tumeur')
  AND type IN ('CR d''imagerie', 'Lettre de liaison', 'Fiche initiale')
