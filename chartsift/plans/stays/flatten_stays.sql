SELECT store_id, patient_ipp, code_visite, entreele, sortie, diagcodes, actes FROM {{all_stays}}
