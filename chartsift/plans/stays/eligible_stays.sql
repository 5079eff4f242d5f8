SELECT stay_store_id AS store_id, patient_ipp, code_visite, entreele, sortie, diagcodes FROM {{audited_stays}}
