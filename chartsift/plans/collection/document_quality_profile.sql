SELECT source, count(*) AS documents,
       count(*) FILTER (id IS NULL OR id = '') AS no_id,
       count(*) FILTER (ipp IS NULL OR ipp = '') AS no_patient,
       count(*) FILTER (doc_day IS NULL) AS bad_start,
       count(*) FILTER (end_day < doc_day) AS reversed,
       count(*) FILTER (type.libelle IS NULL) AS no_type,
       count(*) FILTER (copies > 1) AS repeated_id,
       count(*) FILTER (untagged_sentences > 0) AS untagged,
       count(*) FILTER (bad_codes > 0) AS bad_code
FROM (
    SELECT *, count(id) OVER (PARTITION BY id) AS copies,
           len([1 FOR p IN phrases IF p IS NOT NULL AND coalesce(len(p.tagSans), 0) = 0]) AS untagged_sentences,
           len([1 FOR d IN diagnostics IF NOT regexp_full_match(coalesce(d.uri, ''), 'cim10:[A-Z]\d\d[\d.]*')]) AS bad_codes
    FROM {{dated_documents}}
)
GROUP BY source
