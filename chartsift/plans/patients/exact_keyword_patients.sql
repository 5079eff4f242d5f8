-- The exact numbers that the monthly summaries estimate.
SELECT keyword, period, count(*) AS hits, count(DISTINCT patient_ipp) AS patients
FROM (SELECT *, unnest([strftime(doc_day, '%Y-%m'), strftime(doc_day, '%Y'), 'all']) AS period FROM {{keyword_hits}})
WHERE patient_ipp IS NOT NULL AND doc_day IS NOT NULL
GROUP BY ALL
