-- Each placed hit with every usable dictionary row of its keyword that has no code on the stay.
SELECT h.*, d.codes
FROM {{placed_hits}} h JOIN {{dictionary_entries}} d USING (keyword)
WHERE d.status = 'ok' AND NOT list_has_any(d.code_list, h.diagcodes)
