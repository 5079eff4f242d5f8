-- The findings of 2023.
SELECT * FROM {{uncoded_hits}} WHERE exclusion IS NULL AND year(sortie) = 2023
