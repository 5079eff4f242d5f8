SELECT row_number() OVER (ORDER BY patient_ipp NULLS LAST, keyword, dateDebut NULLS LAST, store_id, "offset")
           AS sort_position,
       patient_ipp, keyword, dateDebut, store_id, "offset", id, sentence
FROM {{keyword_hits}}
