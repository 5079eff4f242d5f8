SELECT keyword, store_id, "offset",
       array_to_string([if(list_contains(terms, lower(p)), '<em>' || p || '</em>', p) FOR p IN pieces], '')
           AS sentence_highlighted,
       len([p FOR p IN pieces IF list_contains(terms, lower(p))])::INT AS marked_words
FROM (SELECT *, regexp_extract_all(sentence, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS pieces FROM {{keyword_hits}})
