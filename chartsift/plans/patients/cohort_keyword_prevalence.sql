WITH noted AS (SELECT DISTINCT ipp, keyword, true AS is_noted FROM {{keyword_hits}} WHERE affirmed),
billed AS (
    SELECT DISTINCT patient_ipp AS ipp, keyword, true AS is_billed
    FROM (SELECT patient_ipp, unnest(diagcodes) AS code FROM {{all_stays}}) JOIN {{usable_codes}} USING (code)
),
asked AS (
    SELECT DISTINCT cohort, ipp, unnest((SELECT list(DISTINCT keyword) FROM {{usable_codes}})) AS keyword
    FROM cohort_patients
    WHERE cohort IS NOT NULL AND ipp IS NOT NULL
)
SELECT cohort, keyword, count(*) AS members, count(is_noted) AS in_notes, count(is_billed) AS in_billing,
       count(*) FILTER (is_noted AND is_billed) AS in_both
FROM asked LEFT JOIN noted USING (ipp, keyword) LEFT JOIN billed USING (ipp, keyword)
GROUP BY ALL
