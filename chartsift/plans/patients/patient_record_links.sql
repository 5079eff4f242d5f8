WITH cited AS (
    SELECT ipp, unnest(tumour.documents) AS id FROM (SELECT ipp, unnest(tumeurs) AS tumour FROM patient_records)
    UNION ALL
    SELECT ipp, unnest(suivi.documents) FROM patient_records
)
SELECT *,
       CASE WHEN EXISTS (FROM clinical_docs d WHERE d.id = c.id AND d.ipp = c.ipp) THEN 'ok'
            WHEN EXISTS (FROM clinical_docs d WHERE d.id = c.id) THEN 'other_patient'
            ELSE 'unknown'
       END AS status
FROM (SELECT ipp, id, count(*) AS citations FROM cited WHERE id IS NOT NULL GROUP BY ALL) c
