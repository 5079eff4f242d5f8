-- The stays with their code lists, and why each is not audited in any period.
WITH bare AS (
    SELECT *,
           [replace(a.uri, 'ccam:', '') FOR a IN coalesce(actes, [])] AS procedures,
           flatten([[c, CASE WHEN length(c) >= 3 THEN c[1:3] END]
                    FOR c IN [replace(d.uri, 'cim10:', '') FOR d IN coalesce(diagnostics, [])]]) AS diagnoses
    FROM {{dated_documents}}
    WHERE source = 'PMSI'
)
SELECT store_id, ipp AS patient_ipp, replace(id, 'PMSI_', '') AS code_visite, doc_day AS entreele, end_day AS sortie,
       list_filter(diagnoses, lambda c, i: c <> '' AND list_position(diagnoses, c) = i) AS diagcodes,
       list_filter(procedures, lambda c, i: c <> '' AND list_position(procedures, c) = i) AS actes,
       providerOrganisation AS site, service AS ward,
       CASE WHEN doc_day IS NULL OR end_day IS NULL OR end_day < doc_day THEN 'bad_dates'
            WHEN end_day - doc_day <= 2 THEN 'too_short'
            WHEN len([c FOR c IN procedures IF c LIKE '%ZZNL%' OR c LIKE '%ZZMK%']) > 0 THEN 'radiotherapy_procedure'
            WHEN len([c FOR c IN diagnoses IF c LIKE '%Z51_0%']) > 0 THEN 'radiotherapy_diagnosis'
       END AS exclusion
FROM bare
