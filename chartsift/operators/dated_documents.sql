-- The collection, with the days written in its two timestamps.
SELECT *,
       try_cast(regexp_extract(dateDebut, '^\d{4}-\d{2}-\d{2}') AS DATE) AS doc_day,
       try_cast(regexp_extract(dateFin, '^\d{4}-\d{2}-\d{2}') AS DATE) AS end_day
FROM clinical_docs
