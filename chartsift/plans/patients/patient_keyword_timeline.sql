WITH gaps AS (
    SELECT *, doc_day - lag(doc_day) OVER (PARTITION BY patient_ipp, keyword ORDER BY doc_day) AS gap
    FROM {{keyword_hits}}
    WHERE affirmed AND patient_ipp IS NOT NULL AND doc_day IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(gap <= 30, 0, 1)) OVER (PARTITION BY patient_ipp, keyword ORDER BY doc_day)::INT AS episode
    FROM gaps
)
SELECT patient_ipp, keyword, episode, min(doc_day) AS first_day, max(doc_day) AS last_day,
       count(*) AS hits, count(DISTINCT store_id) AS documents
FROM numbered
GROUP BY ALL
