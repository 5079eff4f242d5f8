WITH stays AS (FROM {{all_stays}} WHERE patient_ipp IS NOT NULL AND entreele <= sortie),
openings AS (
    SELECT DISTINCT patient_ipp, entreele AS first_day
    FROM stays s
    WHERE NOT EXISTS (
        FROM stays o WHERE o.patient_ipp = s.patient_ipp AND o.entreele < s.entreele AND s.entreele - o.sortie <= 1
    )
),
episodes AS (
    SELECT s.patient_ipp, first_day, max(sortie) AS last_day, count(*) AS stays,
           len(list_distinct(flatten(list(diagcodes)))) AS distinct_codes
    FROM stays s ASOF JOIN openings o ON s.patient_ipp = o.patient_ipp AND s.entreele >= o.first_day
    GROUP BY ALL
)
SELECT *, (lead(first_day) OVER (PARTITION BY patient_ipp ORDER BY first_day) - last_day)::INT AS days_to_next
FROM episodes
