SELECT date_trunc('month', sortie)::DATE AS discharge_month, keyword,
       count(*) AS findings, count(DISTINCT stay_store_id) AS stays
FROM {{uncoded_hits}}
WHERE exclusion IS NULL
GROUP BY ALL
