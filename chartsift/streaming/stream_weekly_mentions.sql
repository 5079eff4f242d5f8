SELECT date_trunc('week', doc_day)::DATE AS week_start, providerOrganisation AS site, keyword,
       count(*) AS hits, count(DISTINCT store_id) AS documents, count(*) FILTER (affirmed) AS affirmed_hits
FROM {{keyword_hits}}
WHERE doc_day IS NOT NULL
GROUP BY ALL
