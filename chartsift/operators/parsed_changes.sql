-- Each distinct change of the feed, with the status of its payload and the document in it.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_extract_string(try_cast(payload AS JSON), '$.id') IS NULL THEN 'no_id'
                ELSE 'ok'
           END AS status
    FROM doc_feed
)
SELECT *, coalesce(op = 'delete' OR (op = 'index' AND status = 'ok'), false) AS valid,
       from_json(CASE WHEN op = 'index' AND status = 'ok' THEN payload END, '{
           "id": "VARCHAR", "ipp": "VARCHAR", "source": "VARCHAR", "dateDebut": "VARCHAR", "dateFin": "VARCHAR",
           "titre": "VARCHAR", "service": "VARCHAR", "providerOrganisation": "VARCHAR",
           "type": {"libelle": "VARCHAR"}, "sousType": {"libelle": "VARCHAR"},
           "phrases": [{"texte": "VARCHAR", "type": "VARCHAR", "ordre": "INTEGER",
                        "tagAvec": ["VARCHAR"], "tagSans": ["VARCHAR"]}],
           "actes": [{"uri": "VARCHAR"}], "diagnostics": [{"uri": "VARCHAR", "type": "VARCHAR"}],
           "texte": "VARCHAR", "tumeurs": [{"uri": "VARCHAR", "stade": "VARCHAR"}],
           "examenBiologie": [{"libelle": "VARCHAR", "valeur": "DOUBLE"}]
       }') AS document
FROM checked
