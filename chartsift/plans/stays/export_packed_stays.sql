WITH pieces AS (
    SELECT store_id,
           [replace(a.uri, 'ccam:', '') FOR a IN coalesce(actes, []) IF a.uri IS NOT NULL] AS procedures,
           [if(length(c) >= 3, c || ',' || c[1:3], c)
            FOR c IN [replace(d.uri, 'cim10:', '') FOR d IN coalesce(diagnostics, []) IF d.uri IS NOT NULL]] AS diagnoses
    FROM clinical_docs
)
SELECT store_id, patient_ipp, code_visite, entreele, sortie,
       list_reduce(diagnoses, lambda text, p: if(contains(text, p), text, text || ',' || p), '') AS diagcodes,
       list_reduce(procedures, lambda text, p: if(contains(text, p), text, text || ',' || p), '') AS actes
FROM {{all_stays}} JOIN pieces USING (store_id)
