-- The typed records of all transaction files.
SELECT
    delivery_date,
    file_name,
    line_no,
    max(as_bigint) FILTER (column_name = 'transaction_nsid') AS transaction_nsid,
    max(as_bigint) FILTER (column_name = 'bu_nsid') AS bu_nsid,
    max(as_bigint) FILTER (column_name = 'customer_nsid') AS customer_nsid,
    max(text) FILTER (column_name = 'transaction_type') AS transaction_type,
    max(text) FILTER (column_name = 'transaction_status') AS transaction_status,
    max(text) FILTER (column_name = 'transaction_number') AS transaction_number,
    max(as_date) FILTER (column_name = 'transaction_date') AS transaction_date,
    max(as_timestamp) FILTER (column_name = 'transaction_last_modified_date')
        AS transaction_last_modified_date,
    max(as_date) FILTER (column_name = 'expected_delivery_date') AS expected_delivery_date
FROM {{extract_cells}}
WHERE entity = 'transaction'
GROUP BY ALL
