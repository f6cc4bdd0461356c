-- The key of every row of every staging view, as a list of texts.
SELECT 'stg_customer' AS table_name, [customer_nsid::TEXT] AS key FROM raw_customer
UNION ALL SELECT 'stg_deleted_records', [transaction_nsid::TEXT] FROM raw_deleted_records
UNION ALL SELECT 'stg_fx_avg_rate', [original_currency, target_currency, rate_date::TEXT]
    FROM {{stg_fx_avg_rate}}
UNION ALL SELECT 'stg_item', [item_nsid::TEXT] FROM raw_item
UNION ALL SELECT 'stg_item_category', [item_category_nsid::TEXT] FROM raw_item_category
UNION ALL SELECT 'stg_item_pattern', [item_pattern_nsid::TEXT] FROM raw_item_pattern
UNION ALL SELECT 'stg_sales_budget', [sales_budget_id::TEXT] FROM raw_sales_budget
UNION ALL SELECT 'stg_subsidiary', [bu_nsid::TEXT] FROM raw_subsidiary
UNION ALL SELECT 'stg_transaction', [transaction_nsid::TEXT] FROM raw_transaction
UNION ALL SELECT 'stg_transactionline', [transaction_nsid::TEXT, transaction_line_nsid::TEXT]
    FROM raw_transactionline
