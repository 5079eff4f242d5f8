WITH totals AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM {{note_sentences}} WHERE len(words) > 0),
frequencies AS (SELECT word, count(DISTINCT (store_id, "offset")) AS holders FROM {{note_words}} GROUP BY word),
terms AS (
    SELECT *, len(list_filter(words, lambda other: other = word)) AS repeats
    FROM (SELECT keyword, store_id, "offset", words, unnest(list_distinct(terms)) AS word FROM {{keyword_hits}})
),
scored AS (
    SELECT keyword, store_id, "offset",
           sum(ln(1 + (total - holders + 0.5::DOUBLE) / (holders + 0.5::DOUBLE))
               * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * len(words) / mean_length))) AS hit_score
    FROM terms JOIN frequencies USING (word), totals
    GROUP BY ALL
)
SELECT keyword, store_id, count(*) AS hits, avg(hit_score) AS score,
       row_number() OVER (PARTITION BY keyword ORDER BY round(avg(hit_score), 6) DESC, store_id) AS note_rank,
       list("offset" ORDER BY round(hit_score, 6) DESC, "offset")[:3] AS best_offsets
FROM scored
GROUP BY keyword, store_id
