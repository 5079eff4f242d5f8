SELECT ipp, identite,
       [CASE WHEN t IS NOT NULL THEN {'uri': t.uri, 'stade': t.stade} END FOR t IN tumeurs] AS tumeurs,
       CASE WHEN suivi IS NOT NULL THEN {'statut': suivi.statut} END AS suivi
FROM patient_records SEMI JOIN cohort_patients USING (ipp)
