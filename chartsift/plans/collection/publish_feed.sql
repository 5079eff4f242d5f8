-- The documents that the feed adds, removes or really changes.
WITH compared AS (
    SELECT store_id,
           CASE WHEN a.store_id IS NULL THEN 'added' WHEN b.store_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN a.actes IS DISTINCT FROM b.actes THEN 'actes' END,
               CASE WHEN a.dateDebut IS DISTINCT FROM b.dateDebut THEN 'dateDebut' END,
               CASE WHEN a.dateFin IS DISTINCT FROM b.dateFin THEN 'dateFin' END,
               CASE WHEN a.diagnostics IS DISTINCT FROM b.diagnostics THEN 'diagnostics' END,
               CASE WHEN a.examenBiologie IS DISTINCT FROM b.examenBiologie THEN 'examenBiologie' END,
               CASE WHEN a.id IS DISTINCT FROM b.id THEN 'id' END,
               CASE WHEN a.ipp IS DISTINCT FROM b.ipp THEN 'ipp' END,
               CASE WHEN a.phrases IS DISTINCT FROM b.phrases THEN 'phrases' END,
               CASE WHEN a.providerOrganisation IS DISTINCT FROM b.providerOrganisation THEN 'providerOrganisation' END,
               CASE WHEN a.service IS DISTINCT FROM b.service THEN 'service' END,
               CASE WHEN a.source IS DISTINCT FROM b.source THEN 'source' END,
               CASE WHEN a.sousType IS DISTINCT FROM b.sousType THEN 'sousType' END,
               CASE WHEN a.texte IS DISTINCT FROM b.texte THEN 'texte' END,
               CASE WHEN a.titre IS DISTINCT FROM b.titre THEN 'titre' END,
               CASE WHEN a.tumeurs IS DISTINCT FROM b.tumeurs THEN 'tumeurs' END,
               CASE WHEN a.type IS DISTINCT FROM b.type THEN 'type' END
           ) AS differing
    FROM clinical_docs AS a FULL JOIN {{changed_documents}} AS b USING (store_id)
)
SELECT store_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change != 'changed' OR differing != ''
