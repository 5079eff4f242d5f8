-- Each hit with every stay, eligible or not, that it belongs to.
SELECT s.* RENAME (store_id AS stay_store_id), h.* EXCLUDE (patient_ipp) RENAME (store_id AS doc_store_id)
FROM {{all_stays}} s
JOIN {{keyword_hits}} h ON h.patient_ipp = s.patient_ipp
 AND h.doc_day BETWEEN s.entreele - CASE WHEN h.type = 'CR d''anesthésie' THEN 90 ELSE 0 END AND s.sortie
