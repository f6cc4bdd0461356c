WITH children AS (
    SELECT 1 AS check_no, 'stg_transactionline' AS table_name,
        transaction_nsid::TEXT AS missing_key, * FROM {{stg_transactionline}}
    UNION ALL SELECT 2, 'stg_transactionline', item_nsid::TEXT, * FROM {{stg_transactionline}}
    UNION ALL SELECT 8, 'stg_transactionline', foreign_currency, * FROM {{stg_transactionline}}
    UNION ALL BY NAME (
        SELECT 3 AS check_no, 'stg_transaction' AS table_name,
            customer_nsid::TEXT AS missing_key, * FROM {{stg_transaction}}
        UNION ALL SELECT 6, 'stg_transaction', bu_nsid::TEXT, * FROM {{stg_transaction}}
    )
    UNION ALL BY NAME (
        SELECT 4 AS check_no, 'stg_item' AS table_name,
            item_category_nsid::TEXT AS missing_key, * FROM {{stg_item}}
        UNION ALL SELECT 5, 'stg_item', item_pattern_nsid::TEXT, * FROM {{stg_item}}
    )
    UNION ALL BY NAME (
        SELECT 7 AS check_no, 'stg_sales_budget' AS table_name,
            bu_code AS missing_key, * FROM {{stg_sales_budget}}
        UNION ALL SELECT 9, 'stg_sales_budget', bu_currency, * FROM {{stg_sales_budget}}
    )
)
SELECT * EXCLUDE (run_id, ingestion_timestamp, source_file_name)
FROM children c
SEMI JOIN {{missing_values}} m ON m.check_no = c.check_no AND m.value = c.missing_key
