WITH listed AS (
    SELECT ipp, 'record' AS place, NULL AS store_id, NULL AS doc_day, unnest(tumeurs).uri AS uri FROM patient_records
    UNION ALL
    SELECT ipp, 'form', store_id, doc_day, unnest(tumeurs).uri FROM {{dated_documents}} WHERE source = 'Fiche tumeur'
    UNION ALL
    SELECT ipp, 'stay', store_id, doc_day, unnest(diagnostics).uri FROM {{dated_documents}} WHERE source = 'PMSI'
)
SELECT ipp, left(replace(uri, 'cim10:', ''), 3) AS category, bool_or(place = 'record') AS in_record,
       count(DISTINCT store_id) FILTER (place = 'form') AS forms,
       count(DISTINCT store_id) FILTER (place = 'stay') AS stays,
       min(doc_day) AS first_day, count(DISTINCT place) = 3 AS agreed
FROM listed
WHERE ipp IS NOT NULL AND regexp_full_match(category, 'C[0-9][0-9]')
GROUP BY ipp, category
