-- The lines of the last well-formed transactionline file, without run id and ingestion time.
SELECT
    max(as_bigint) FILTER (column_name = 'transaction_nsid') AS transaction_nsid,
    max(as_bigint) FILTER (column_name = 'item_nsid') AS item_nsid,
    max(as_bigint) FILTER (column_name = 'transaction_line_nsid') AS transaction_line_nsid,
    max(as_quantity) FILTER (column_name = 'quantity') AS quantity,
    max(as_money) FILTER (column_name = 'foreign_amount') AS foreign_amount,
    max(text) FILTER (column_name = 'foreign_currency') AS foreign_currency,
    max(as_rate) FILTER (column_name = 'bu_rate') AS bu_rate,
    max(as_timestamp) FILTER (column_name = 'transaction_line_last_modified_date')
        AS transaction_line_last_modified_date,
    file_name AS source_file_name
FROM {{extract_cells}}
WHERE entity = 'transactionline' AND delivery_date = (
    SELECT max(delivery_date) FROM {{well_formed_files}} WHERE entity = 'transactionline'
)
GROUP BY file_name, line_no
