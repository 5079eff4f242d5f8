-- The latest valid change of each document.
SELECT store_id, seq, op, count(*) OVER (PARTITION BY store_id) AS versions, document.*
FROM {{parsed_changes}}
WHERE valid
QUALIFY seq = max(seq) OVER (PARTITION BY store_id)
