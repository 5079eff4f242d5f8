-- Billed rows and distinct stays per month of discharge and billing group.
SELECT trunc(sortie, 'month') AS discharge_month,
       ghm_code,
       count(*) AS billed_rows,
       count(DISTINCT code_visite) AS stays
FROM billing_rows
WHERE sortie BETWEEN :first_day AND :last_day
GROUP BY discharge_month, ghm_code
