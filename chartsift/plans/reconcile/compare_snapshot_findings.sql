WITH both_runs AS (
    SELECT stay_store_id, keyword, true AS is_current
    FROM {{findings}}
    WHERE patient_ipp IN (SELECT n.ipp FROM clinical_docs_next n)
    UNION ALL
    (WITH clinical_docs AS (FROM clinical_docs_next) SELECT stay_store_id, keyword, false FROM {{findings}})
)
SELECT stay_store_id, keyword,
       count(*) FILTER (is_current) AS current_findings, count(*) FILTER (NOT is_current) AS next_findings,
       CASE WHEN current_findings = 0 THEN 'new'
            WHEN next_findings = 0 THEN 'gone'
            WHEN current_findings = next_findings THEN 'same'
            ELSE 'changed'
       END AS status
FROM both_runs
GROUP BY stay_store_id, keyword
