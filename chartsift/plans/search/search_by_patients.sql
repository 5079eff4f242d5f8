SELECT keyword, store_id, "offset", id, patient_ipp, sentence
FROM {{keyword_hits}}
WHERE patient_ipp IN (SELECT c.ipp FROM cohort_patients c WHERE cohort = 'aulne')
   OR patient_ipp BETWEEN '200000000' AND '399999999'
