-- The eligible stays discharged in 2023.
SELECT * RENAME (store_id AS stay_store_id) FROM {{all_stays}} WHERE exclusion IS NULL AND year(sortie) = 2023
