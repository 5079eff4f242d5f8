SELECT store_id, origin, id, ipp, source, dateDebut, dateFin, titre, service,
       coalesce(len(phrases), 0)::INT AS sentence_count, coalesce(len(diagnostics), 0)::INT AS diagnosis_count
FROM {{changed_documents}}
