SELECT keyword, store_id, "offset", id, patient_ipp, source, dateDebut, titre, service, providerOrganisation,
       type, sousType, sentence, sentence_order, tagSans
FROM {{keyword_hits}}
