SELECT keyword, store_id, "offset", id, patient_ipp, sentence,
       row_number() OVER (PARTITION BY keyword, store_id ORDER BY "offset")::INT AS hit_rank,
       count(*) OVER (PARTITION BY keyword, store_id) AS document_hits
FROM {{keyword_hits}}
QUALIFY hit_rank <= 3
