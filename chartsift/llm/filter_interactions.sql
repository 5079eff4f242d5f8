-- Every order of the five filters applied to every document.
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM worded LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
applied AS (
    SELECT *, coalesce(list_filter([1, 2, 3, 4, 5], lambda k: contains(fails, filter_order[k]))[1], 6) AS gone_at
    FROM judged, orders
),
counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (gone_at > step) AS kept,
           count(*) FILTER (gone_at = step) AS removed,
           count(*) FILTER (gone_at < step AND contains(fails, filter_order[step])) AS redundant,
           count(*) FILTER (fails = filter_order[step]) AS unique_fails,
           count(*) FILTER (gone_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (gone_at = step AND toxic = 1) AS toxic_lost
    FROM applied, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
