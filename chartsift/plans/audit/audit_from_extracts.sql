SELECT h.stay_store_id, h.code_visite, h.keyword, h.doc_store_id, h."offset", d.codes, h.sentence
FROM {{placed_hits}} h
JOIN {{export_packed_stays}} packed ON packed.store_id = h.stay_store_id
JOIN {{dictionary_entries}} d ON d.keyword = h.keyword
WHERE len(d.code_list) > 0 AND NOT list_has_any(d.code_list, string_split(packed.diagcodes, ','))
