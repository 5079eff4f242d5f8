WITH clinical_docs AS MATERIALIZED {{deciding_changes}}
SELECT store_id, seq, versions, patient_ipp, code_visite, entreele, sortie, diagcodes,
       exclusion IS NULL AND year(sortie) = 2023 AS eligible
FROM {{all_stays}} JOIN (SELECT store_id, seq, versions FROM clinical_docs) USING (store_id)
