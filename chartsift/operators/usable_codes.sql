-- Each usable keyword with each of its codes.
SELECT DISTINCT keyword, unnest(code_list) AS code FROM {{dictionary_entries}} WHERE status = 'ok'
