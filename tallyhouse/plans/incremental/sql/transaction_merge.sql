SELECT * EXCLUDE (run_id, ingestion_timestamp, source_file_name)
FROM {{stg_transaction}} ANTI JOIN raw_deleted_records USING (transaction_nsid)
WHERE transaction_nsid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_nsid
    ORDER BY transaction_last_modified_date DESC, bu_nsid DESC, customer_nsid DESC,
        transaction_type DESC, transaction_status DESC, transaction_number DESC,
        transaction_date DESC, expected_delivery_date DESC
)
