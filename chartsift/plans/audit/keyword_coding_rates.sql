SELECT keyword, count(stay_store_id) AS mentioned_stays,
       count(*) FILTER (affirmed_hits > 0) AS affirmed_stays,
       count(*) FILTER (affirmed_hits > 0 AND missing) AS missing_stays,
       missing_stays / nullif(affirmed_stays, 0) AS missing_rate
FROM (SELECT DISTINCT keyword FROM {{usable_codes}}) LEFT JOIN {{stay_evidence}} USING (keyword)
GROUP BY keyword
