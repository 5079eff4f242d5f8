SELECT stay_store_id, code, code_visite, list(keyword ORDER BY keyword) AS keywords
FROM (SELECT stay_store_id, code_visite, unnest(diagcodes) AS code FROM {{audited_stays}})
JOIN {{usable_codes}} USING (code)
LEFT JOIN (SELECT stay_store_id, keyword, affirmed_hits FROM {{stay_evidence}}) USING (stay_store_id, keyword)
GROUP BY stay_store_id, code, code_visite
HAVING coalesce(sum(affirmed_hits), 0) = 0
