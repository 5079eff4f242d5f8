SELECT keyword, count(DISTINCT store_id) AS documents, count(store_id) AS sentences,
       count(DISTINCT patient_ipp) AS patients
FROM {{plain_keywords}} LEFT JOIN {{keyword_hits}} USING (keyword)
GROUP BY keyword
