SELECT * REPLACE (
    nullif(trim(transaction_type, ' '), '') AS transaction_type,
    nullif(trim(transaction_status, ' '), '') AS transaction_status,
    nullif(trim(transaction_number, ' '), '') AS transaction_number
)
FROM raw_transaction
