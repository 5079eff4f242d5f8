SELECT ghm_code, count(*) AS stays,
       quantile_disc(sortie - entreele, 0.5)::INT AS p50,
       quantile_disc(sortie - entreele, 0.9)::INT AS p90,
       quantile_disc(sortie - entreele, 0.99)::INT AS p99
FROM {{all_stays}} JOIN (SELECT DISTINCT code_visite, ghm_code FROM billing_rows WHERE ghm_code <> '') USING (code_visite)
WHERE entreele <= sortie
GROUP BY ghm_code
