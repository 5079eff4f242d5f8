SELECT keyword, store_id, "offset", id, patient_ipp, sentence
FROM {{keyword_hits}} SEMI JOIN requested_docs USING (id)
