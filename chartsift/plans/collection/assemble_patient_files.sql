WITH entries AS (
    SELECT ipp, store_id, false AS cited FROM clinical_docs WHERE source IN ('CR', 'Fiche tumeur')
    UNION ALL
    SELECT link.ipp, store_id, true FROM {{patient_record_links}} link JOIN clinical_docs USING (id)
),
files AS (SELECT ipp, store_id, bool_or(cited) AS cited FROM entries SEMI JOIN cohort_patients USING (ipp) GROUP BY ALL)
SELECT f.ipp, store_id, row_number() OVER (PARTITION BY f.ipp ORDER BY doc_day NULLS LAST, store_id) AS position,
       id, source, doc_day, cited, d.ipp IS NOT DISTINCT FROM f.ipp AS own, r.suivi.statut AS statut,
       CASE WHEN d.ipp = f.ipp THEN texte END AS texte
FROM files f JOIN {{dated_documents}} d USING (store_id) LEFT JOIN patient_records r ON r.ipp = f.ipp
