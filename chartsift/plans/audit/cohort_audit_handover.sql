SELECT * FROM {{missing_code_audit}} WHERE patient_ipp IN (SELECT ipp FROM cohort_patients)
