-- The entity files without a fault.
SELECT * FROM {{entity_files}} ANTI JOIN {{conform_schema}} USING (delivery_date, file_name)
