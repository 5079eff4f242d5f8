WITH known AS (SELECT unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{N}]+')) AS word FROM keyword_codes),
billed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS category_stays
    FROM (SELECT stay_store_id, unnest(diagcodes) AS category FROM {{audited_stays}})
    WHERE length(category) = 3
),
written AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS word_stays
    FROM (SELECT DISTINCT stay_store_id, unnest(words) AS word
          FROM {{audited_stays}} JOIN {{note_sentences}} USING (patient_ipp)
          WHERE affirmed AND doc_day BETWEEN entreele - if(type = 'CR d''anesthésie', 90, 0) AND sortie)
),
scored AS (
    SELECT category, word, category_stays, word_stays, count(*) AS both_stays,
           both_stays / (category_stays + word_stays - both_stays) AS score
    FROM billed JOIN written USING (stay_store_id) ANTI JOIN known USING (word)
    GROUP BY category, word, category_stays, word_stays
    HAVING both_stays >= 3
)
SELECT category, word, row_number() OVER (PARTITION BY category ORDER BY score DESC, word)::INT AS word_rank,
       category_stays, word_stays, both_stays, score
FROM scored
QUALIFY word_rank <= 5
