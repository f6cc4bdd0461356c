-- The business columns of the raw tables.
SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text
FROM duckdb_columns()
WHERE starts_with(table_name, 'raw_')
    AND column_name NOT IN ('run_id', 'ingestion_timestamp', 'source_file_name')
