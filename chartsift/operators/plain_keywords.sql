-- The distinct keywords with a word and without search syntax.
SELECT DISTINCT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{N}]+') AS terms
FROM keyword_codes
WHERE regexp_matches(keyword, '[\p{L}\p{N}]') AND NOT regexp_matches(keyword, '["|*~()+]|^-| -')
