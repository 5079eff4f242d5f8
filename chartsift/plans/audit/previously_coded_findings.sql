SELECT e.stay_store_id, e.keyword, earlier.store_id AS earlier_store_id, earlier.sortie AS earlier_sortie,
       (s.entreele - earlier.sortie)::INT AS days_between
FROM {{stay_evidence}} e
JOIN {{audited_stays}} s ON s.stay_store_id = e.stay_store_id
JOIN {{usable_codes}} d ON d.keyword = e.keyword
JOIN {{all_stays}} earlier ON earlier.patient_ipp = s.patient_ipp
WHERE e.missing AND earlier.sortie < s.entreele AND list_contains(earlier.diagcodes, d.code)
QUALIFY row_number() OVER (PARTITION BY e.stay_store_id, e.keyword ORDER BY earlier.sortie DESC, earlier.store_id DESC) = 1
