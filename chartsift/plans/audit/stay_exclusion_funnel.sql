SELECT site,
       CASE WHEN exclusion = 'bad_dates' THEN exclusion
            WHEN year(sortie) <> 2023 THEN 'outside_period'
            WHEN exclusion IS NOT NULL THEN exclusion
            WHEN flagged IS NULL THEN 'no_mention'
            WHEN flagged THEN 'flagged'
            ELSE 'fully_coded'
       END AS outcome,
       count(*) AS stays, count(DISTINCT patient_ipp) AS patients
FROM {{all_stays}}
LEFT JOIN (SELECT stay_store_id AS store_id, bool_or(missing) AS flagged FROM {{stay_evidence}} GROUP BY ALL)
    USING (store_id)
GROUP BY ALL
