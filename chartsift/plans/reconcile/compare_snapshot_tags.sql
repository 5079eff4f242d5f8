WITH pairs AS (
    SELECT coalesce(c.tagSans, []) AS current_tags, coalesce(n.tagSans, []) AS next_tags
    FROM {{all_sentences}} c
    JOIN (WITH clinical_docs AS (FROM clinical_docs_next) FROM {{all_sentences}}) n USING (store_id, "offset", sentence)
)
SELECT tag,
       count(*) FILTER (list_contains(current_tags, tag) AND list_contains(next_tags, tag)) AS in_both,
       count(*) FILTER (NOT list_contains(next_tags, tag)) AS current_only,
       count(*) FILTER (NOT list_contains(current_tags, tag)) AS next_only,
       in_both / count(*) AS agreement
FROM (SELECT *, unnest(list_distinct(current_tags || next_tags)) AS tag FROM pairs)
GROUP BY tag
