SELECT DISTINCT code_visite, ghm_code, ghm_lib, nullif(right(ghm_code, 1), '') AS code_severite
FROM billing_rows
WHERE year(sortie) = 2023
