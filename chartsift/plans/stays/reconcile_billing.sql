WITH stays AS (
    SELECT code_visite, count(*) AS n, list(sortie) AS discharges FROM {{all_stays}} GROUP BY ALL
),
billed AS (
    SELECT code_visite, count(*) AS n, list(sortie) AS discharges, count(DISTINCT nullif(ghm_code, '')) AS group_codes
    FROM billing_rows
    GROUP BY ALL
)
SELECT code_visite, coalesce(s.n, 0) AS stay_rows, coalesce(b.n, 0) AS billed_rows,
       coalesce(b.group_codes, 0) AS group_count,
       CASE WHEN stay_rows = 0 THEN 'no_stay'
            WHEN group_count = 0 THEN 'not_billed'
            WHEN group_count > 1 THEN 'several_groups'
            WHEN len(list_distinct(s.discharges || b.discharges)) > 1 THEN 'dates_differ'
            ELSE 'ok'
       END AS status
FROM stays s FULL JOIN billed b USING (code_visite)
WHERE code_visite IS NOT NULL
