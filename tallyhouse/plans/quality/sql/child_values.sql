-- For each check, the value that each child row refers to.
SELECT *
FROM (
    SELECT 1 AS check_no, transaction_nsid::TEXT AS value FROM raw_transactionline
    UNION ALL SELECT 2, item_nsid::TEXT FROM raw_transactionline
    UNION ALL SELECT 3, customer_nsid::TEXT FROM raw_transaction
    UNION ALL SELECT 4, item_category_nsid::TEXT FROM raw_item
    UNION ALL SELECT 5, item_pattern_nsid::TEXT FROM raw_item
    UNION ALL SELECT 6, bu_nsid::TEXT FROM raw_transaction
    UNION ALL SELECT 7, bu_code FROM {{stg_sales_budget}}
    UNION ALL SELECT 8, foreign_currency FROM {{stg_transactionline}}
    UNION ALL SELECT 9, bu_currency FROM {{stg_sales_budget}}
)
WHERE value IS NOT NULL
