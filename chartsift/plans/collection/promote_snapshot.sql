WITH promoted AS (
    SELECT *, CASE WHEN store_id IN (SELECT store_id FROM clinical_docs) THEN 'replaced' ELSE 'added' END AS change
    FROM clinical_docs_next
    UNION ALL BY NAME
    SELECT *, 'kept' AS change
    FROM clinical_docs old
    ANTI JOIN clinical_docs_next same_document ON old.store_id = same_document.store_id
    ANTI JOIN clinical_docs_next same_patient ON old.ipp = same_patient.ipp
)
SELECT store_id, change, id, ipp, source, dateDebut, titre, coalesce(len(phrases), 0)::INT AS sentence_count,
       diagnostics, examenBiologie, examenImagerie
FROM promoted
UNION ALL BY NAME
SELECT store_id, 'dropped' AS change FROM clinical_docs ANTI JOIN promoted USING (store_id)
