SELECT date_trunc('month', sortie)::DATE AS discharge_month, ghm_code,
       count(*) AS billed_rows, count(DISTINCT code_visite) AS stays
FROM billing_rows
WHERE year(sortie) = 2023
GROUP BY ALL
