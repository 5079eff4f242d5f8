WITH diagnosed AS (
    SELECT patient_ipp AS ipp, min(entreele) AS index_day
    FROM {{all_stays}}
    WHERE len([c FOR c IN diagcodes IF starts_with(c, 'C1')]) > 0
    GROUP BY ALL
),
mentions AS (FROM diagnosed JOIN {{note_sentences}} USING (ipp) WHERE affirmed AND doc_day - index_day <= 180),
selected AS (
    SELECT ipp, index_day, min(doc_day) AS mention_day
    FROM mentions
    WHERE list_contains(words, 'anémie') AND doc_day >= index_day
      AND ipp NOT IN (SELECT ipp FROM mentions WHERE list_contains(words, 'sepsis'))
    GROUP BY ALL
)
SELECT selected.*, identite.sexe AS sexe, identite.anneeNaissance AS birth_year
FROM selected LEFT JOIN patient_records USING (ipp)
