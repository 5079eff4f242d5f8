SELECT keyword, store_id, "offset", id, patient_ipp, sentence
FROM {{keyword_hits}}
WHERE list_has_all(tagAvec, ['AVEC_ATCD', 'AVEC_FAMILIAL']) AND list_has_all(tagSans, ['SANS_NEGATION', 'SANS_HYPOTHESE'])
