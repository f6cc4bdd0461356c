-- Every value, nulls included, of the join columns of the two large tables.
SELECT 'raw_transactionline' AS table_name, column_name, key_value
FROM raw_transactionline
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (transaction_nsid, item_nsid))
UNION ALL
SELECT 'raw_transaction', column_name, key_value
FROM raw_transaction
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (transaction_nsid, customer_nsid, bu_nsid))
