WITH production AS MATERIALIZED {{comparable_documents}},
stays AS (
    (WITH clinical_docs AS (FROM production) SELECT *, true AS is_left FROM {{all_stays}})
    UNION ALL
    (WITH clinical_docs AS (FROM clinical_docs_next) SELECT *, false FROM {{all_stays}})
)
SELECT patient_ipp, code_visite, code, count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows
FROM (SELECT *, unnest(diagcodes) AS code FROM stays)
GROUP BY ALL
HAVING left_rows <> right_rows
