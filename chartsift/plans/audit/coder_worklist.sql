WITH flagged AS (
    SELECT stay_store_id, list(keyword ORDER BY keyword) AS keywords, sum(affirmed_hits)::BIGINT AS affirmed_hits
    FROM {{stay_evidence}}
    WHERE missing AND affirmed_hits > 0
    GROUP BY stay_store_id
),
billed AS (
    SELECT code_visite, max(code_severite)::INT AS severity
    FROM {{stay_groups}}
    WHERE code_severite IN ('1', '2', '3', '4')
    GROUP BY code_visite
)
SELECT stay_store_id, code_visite, ward AS service, severity, keywords, affirmed_hits,
       row_number() OVER (PARTITION BY ward
                          ORDER BY severity NULLS LAST, len(keywords) DESC, affirmed_hits DESC, stay_store_id) AS work_rank
FROM flagged JOIN {{audited_stays}} USING (stay_store_id) LEFT JOIN billed USING (code_visite)
