WITH stays AS (FROM {{all_stays}}),
held AS (FROM (SELECT store_id, unnest(diagcodes) AS code FROM stays) WHERE length(code) = 3),
premises AS (
    SELECT store_id, [code] AS codes FROM held
    UNION ALL
    SELECT store_id, [a.code, b.code] FROM held a JOIN held b USING (store_id) WHERE a.code < b.code
),
counted AS (
    SELECT codes, code, given_stays, implied_stays, count(*) AS both_stays
    FROM (SELECT *, count(*) OVER (PARTITION BY codes) AS given_stays FROM premises)
    JOIN (SELECT *, count(*) OVER (PARTITION BY code) AS implied_stays FROM held) USING (store_id)
    WHERE NOT list_contains(codes, code)
    GROUP BY ALL
)
SELECT array_to_string(codes, ',') AS given, code AS implied, given_stays, both_stays,
       both_stays / given_stays AS confidence,
       both_stays / given_stays * (SELECT count(*) FROM stays) / implied_stays AS lift
FROM counted
WHERE both_stays >= 3 AND both_stays * 1000 >= (SELECT count(*) FROM stays) AND both_stays * 5 >= given_stays
