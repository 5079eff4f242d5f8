WITH mentioned AS (
    SELECT stay_store_id, keyword, patient_ipp, code_visite, count(*) AS hits,
           count(*) FILTER (affirmed) AS affirmed_hits, count(DISTINCT doc_store_id) AS documents,
           min(doc_day) AS first_day, max(doc_day) AS last_day
    FROM {{placed_hits}} SEMI JOIN {{usable_codes}} USING (keyword)
    WHERE exclusion IS NULL AND year(sortie) = 2023
    GROUP BY ALL
)
SELECT mentioned.*, coalesce(found, false) AS missing
FROM mentioned
LEFT JOIN (SELECT DISTINCT stay_store_id, keyword, true AS found FROM {{findings}}) USING (stay_store_id, keyword)
