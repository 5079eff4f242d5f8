SELECT store_id, id, dateDebut, type,
       [CASE WHEN p IS NOT NULL THEN {'texte': p.texte, 'tagSans': p.tagSans} END FOR p IN phrases] AS phrases,
       [CASE WHEN d IS NOT NULL THEN {'uri': d.uri} END FOR d IN diagnostics] AS diagnostics
FROM clinical_docs
