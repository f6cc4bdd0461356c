-- Each record of each entity file.
SELECT l.*, names, len(fields) <> len(names) AS malformed
FROM {{entity_lines}} l JOIN {{entity_files}} USING (delivery_date, file_name)
WHERE NOT is_header
