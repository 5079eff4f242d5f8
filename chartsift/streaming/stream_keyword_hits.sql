WITH changes AS MATERIALIZED (FROM {{parsed_changes}} WHERE op = 'index' AND status = 'ok'),
clinical_docs AS (SELECT seq AS store_id, document.* FROM changes)
SELECT c.seq, h.keyword, h."offset", c.store_id, h.id, h.ipp, h.sentence
FROM {{keyword_hits}} h JOIN changes c ON c.seq = h.store_id
