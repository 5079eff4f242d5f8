WITH l AS {{comparable_documents}},
r AS (FROM clinical_docs_next),
left_columns AS (SELECT column_name, column_type FROM (DESCRIBE clinical_docs)),
right_columns AS (SELECT column_name FROM (DESCRIBE clinical_docs_next)),
paired AS (SELECT store_id, to_json(l) AS left_row, to_json(r) AS right_row FROM l JOIN r USING (store_id))
SELECT 'cell' AS kind, store_id, column_name,
       CASE WHEN column_type = 'VARCHAR' THEN json_extract_string(left_row, column_name) END AS left_value,
       CASE WHEN column_type = 'VARCHAR' THEN json_extract_string(right_row, column_name) END AS right_value
FROM paired
JOIN (FROM left_columns SEMI JOIN right_columns USING (column_name))
    ON json_extract(left_row, column_name)::VARCHAR IS DISTINCT FROM json_extract(right_row, column_name)::VARCHAR
UNION ALL BY NAME SELECT 'left_row' AS kind, store_id FROM l ANTI JOIN r USING (store_id)
UNION ALL BY NAME SELECT 'right_row' AS kind, store_id FROM r ANTI JOIN l USING (store_id)
UNION ALL BY NAME SELECT 'left_column' AS kind, column_name FROM left_columns ANTI JOIN right_columns USING (column_name)
UNION ALL BY NAME SELECT 'right_column' AS kind, column_name FROM right_columns ANTI JOIN left_columns USING (column_name)
