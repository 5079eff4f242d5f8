-- The exact counts that the frequent-pairs sketch estimates.
SELECT first_word, second_word, count(*) AS occurrences
FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY store_id, "offset" ORDER BY place) AS second_word
      FROM {{note_words}})
WHERE second_word IS NOT NULL
GROUP BY ALL
