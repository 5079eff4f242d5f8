-- The cohort extract without stored_in, which depends on where the table lies.
SELECT * EXCLUDE (doc_day, end_day), 'current' AS snapshot
FROM {{dated_documents}} SEMI JOIN cohort_patients USING (ipp)
WHERE source IN ('CR', 'Fiche tumeur') AND year(doc_day) = 2023
