WITH per_stay AS (
    SELECT site, ward AS service, date_trunc('month', sortie)::DATE AS discharge_month, coalesce(found, 0) AS found
    FROM {{audited_stays}}
    LEFT JOIN (SELECT stay_store_id, count(*) AS found FROM {{findings}} GROUP BY ALL) USING (stay_store_id)
)
SELECT (3 - grouping(site) - grouping(service) - grouping(discharge_month))::INT AS depth,
       site, service, discharge_month, count(*) AS stays, count(*) FILTER (found > 0) AS flagged_stays,
       sum(found)::BIGINT AS findings, flagged_stays / stays AS flagged_share
FROM per_stay
GROUP BY ROLLUP (site, service, discharge_month)
HAVING count(*) > 0
