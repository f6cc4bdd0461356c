-- The staged lines without lineage.
SELECT * EXCLUDE (run_id, ingestion_timestamp, source_file_name) FROM {{stg_transactionline}}
