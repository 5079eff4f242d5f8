SELECT keyword, store_id, "offset", id, patient_ipp, sentence,
       count(DISTINCT store_id) OVER (PARTITION BY keyword) AS total_documents
FROM {{keyword_hits}}
QUALIFY dense_rank() OVER (PARTITION BY keyword ORDER BY store_id) <= 50
