-- The collection after the feed.
SELECT *, 'kept' AS origin FROM clinical_docs ANTI JOIN {{deciding_changes}} USING (store_id)
UNION ALL BY NAME
SELECT *, CASE WHEN store_id IN (SELECT store_id FROM clinical_docs) THEN 'updated' ELSE 'inserted' END AS origin
FROM {{deciding_changes}}
WHERE op = 'index'
