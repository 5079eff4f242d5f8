SELECT store_id, if(doc_day IS NULL, 'undated', dateDebut[1:4]) AS folder,
       regexp_replace(texte, '[\t\r\n]', ' ', 'g') AS note_text
FROM {{dated_documents}}
WHERE source = 'CR' AND texte IS NOT NULL
