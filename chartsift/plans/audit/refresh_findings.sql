WITH changed AS MATERIALIZED {{changed_documents}},
both_runs AS (
    SELECT stay_store_id, keyword, true AS is_before FROM {{findings}}
    UNION ALL
    (WITH clinical_docs AS (FROM changed) SELECT stay_store_id, keyword, false FROM {{findings}})
)
SELECT stay_store_id, keyword,
       count(*) FILTER (is_before) AS findings_before, count(*) FILTER (NOT is_before) AS findings_after,
       CASE WHEN findings_before = 0 THEN 'opened' WHEN findings_after = 0 THEN 'resolved' ELSE 'open' END AS status
FROM both_runs
GROUP BY stay_store_id, keyword
