SELECT stay_store_id, code_visite, keyword, doc_store_id, "offset", codes FROM {{findings}}
