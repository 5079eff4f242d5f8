-- One row per non-null sentence of any document.
SELECT store_id, (place - 1)::INT AS "offset", id, ipp, ipp AS patient_ipp, source, dateDebut, doc_day, titre,
       service, providerOrganisation, type.libelle AS type, sousType.libelle AS sousType,
       phrase.texte AS sentence, phrase.ordre AS sentence_order, phrase.tagAvec AS tagAvec, phrase.tagSans AS tagSans,
       regexp_extract_all(lower(coalesce(phrase.texte, '')), '[\p{L}\p{N}]+') AS words,
       coalesce(list_has_all(phrase.tagSans, ['SANS_ATCD', 'SANS_NEGATION', 'SANS_HYPOTHESE']), false) AS affirmed
FROM (SELECT * EXCLUDE (phrases), unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place
      FROM {{dated_documents}})
WHERE phrase IS NOT NULL
