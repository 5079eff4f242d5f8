-- Each dictionary row with its cleaned codes and its status.
SELECT keyword, codes, code_list,
       CASE WHEN keyword IS NULL OR NOT regexp_matches(keyword, '[\p{L}\p{N}]') THEN 'no_keyword'
            WHEN len(code_list) = 0 THEN 'no_codes'
            WHEN regexp_matches(keyword, '["|*~()+]|^-| -') THEN 'syntax'
            ELSE 'ok'
       END AS status
FROM (SELECT *, list_filter(pieces, lambda c, i: c <> '' AND list_position(pieces, c) = i) AS code_list
      FROM (SELECT *, [trim(c, ' ') FOR c IN string_split(coalesce(codes, ''), ',')] AS pieces FROM keyword_codes))
