WITH notes AS (
    SELECT store_id, ipp, doc_day, count(*) AS hits
    FROM {{keyword_hits}}
    WHERE ipp IS NOT NULL AND doc_day IS NOT NULL
      AND store_id NOT IN (SELECT doc_store_id FROM {{placed_hits}} WHERE entreele <= sortie)
    GROUP BY ALL
)
SELECT n.store_id, n.ipp, n.doc_day, n.hits,
       (n.doc_day - max(s.sortie) FILTER (s.sortie < n.doc_day))::INT AS days_since_discharge,
       (min(s.entreele) FILTER (s.entreele > n.doc_day) - n.doc_day)::INT AS days_to_admission
FROM notes n LEFT JOIN (FROM {{all_stays}} WHERE entreele <= sortie) s ON s.patient_ipp = n.ipp
GROUP BY n.store_id, n.ipp, n.doc_day, n.hits
