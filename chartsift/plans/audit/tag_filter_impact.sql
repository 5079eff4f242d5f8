WITH settings AS (
    SELECT n % 2 = 1 AS sans_atcd, n // 2 % 2 = 1 AS sans_negation, n // 4 = 1 AS sans_hypothese FROM range(8) r(n)
)
SELECT sans_atcd, sans_negation, sans_hypothese, count(stay_store_id) AS findings,
       count(DISTINCT stay_store_id) AS stays, count(*) FILTER (doc_day < entreele) AS lookback_findings
FROM settings
LEFT JOIN {{findings}} ON (NOT sans_atcd OR list_contains(tagSans, 'SANS_ATCD'))
    AND (NOT sans_negation OR list_contains(tagSans, 'SANS_NEGATION'))
    AND (NOT sans_hypothese OR list_contains(tagSans, 'SANS_HYPOTHESE'))
GROUP BY ALL
