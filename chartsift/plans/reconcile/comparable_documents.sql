-- The production documents that acceptance should have: those of its store_id values and its patients.
SELECT *
FROM clinical_docs
WHERE store_id IN (SELECT store_id FROM clinical_docs_next) OR ipp IN (SELECT ipp FROM clinical_docs_next)
