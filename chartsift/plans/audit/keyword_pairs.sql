WITH affirmed AS (
    SELECT stay_store_id, keyword, count(*) OVER (PARTITION BY keyword) AS stays
    FROM {{stay_evidence}}
    WHERE affirmed_hits > 0
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.stays AS stays_a, b.stays AS stays_b, count(*) AS stays_both,
       count(*) * (SELECT count(DISTINCT stay_store_id) FROM affirmed) / (a.stays * b.stays) AS lift
FROM affirmed a JOIN affirmed b ON a.stay_store_id = b.stay_store_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.stays, b.stays
