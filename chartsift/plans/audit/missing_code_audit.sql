SELECT patient_ipp, code_visite, strftime(entreele, '%d/%m/%Y') AS entreele, strftime(sortie, '%d/%m/%Y') AS sortie,
       NULL::VARCHAR AS ghm_code, NULL::VARCHAR AS ghm_lib, NULL::VARCHAR AS code_severite, providerOrganisation,
       strftime(doc_day, '%d/%m/%Y') AS date_doc, titre, sousType, id, type, keyword, sentence, codes,
       'https://viewer.invalid/group/guest/document/-/contenu/-/' || id AS document_link
FROM {{findings}}
