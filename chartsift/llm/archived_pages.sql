WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_page
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id > first_page AS revisit FROM captures
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
    if(revisit, first_page, NULL) AS refers_to
FROM judged
