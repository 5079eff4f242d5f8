SELECT ipp,
    (SELECT count(*) FROM clinical_docs AS held WHERE held.ipp = listed.ipp) AS documents,
    (SELECT count(*) FROM patient_records AS held WHERE held.ipp = listed.ipp) AS records,
    0::BIGINT AS documents_left,
    0::BIGINT AS records_left
FROM (SELECT DISTINCT ipp FROM cohort_patients WHERE cohort = 'dahlia' AND ipp IS NOT NULL) AS listed
