SELECT seq, store_id, status, document.id, document.ipp, document.source, document.type.libelle AS type,
       try_cast(regexp_extract(document.dateDebut, '^\d{4}-\d{2}-\d{2}') AS DATE) AS doc_day,
       CASE WHEN status = 'ok' THEN coalesce(len(document.phrases), 0)::INT END AS sentence_count,
       CASE WHEN status = 'ok' THEN coalesce(len(document.diagnostics), 0)::INT END AS diagnosis_count
FROM {{parsed_changes}}
WHERE op = 'index'
