WITH snapshots AS (
    SELECT 'current' AS snapshot, source, ipp, phrases, doc_day FROM {{dated_documents}}
    UNION ALL
    (WITH clinical_docs AS (FROM clinical_docs_next) SELECT 'next', source, ipp, phrases, doc_day FROM {{dated_documents}})
)
SELECT snapshot, source, count(*) AS documents, count(DISTINCT ipp) AS patients,
       coalesce(sum(len([p FOR p IN phrases IF p IS NOT NULL])), 0)::BIGINT AS sentences,
       min(doc_day) AS first_day, max(doc_day) AS last_day
FROM snapshots
GROUP BY ALL
