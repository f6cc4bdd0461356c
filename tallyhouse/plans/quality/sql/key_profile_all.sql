WITH views (table_name, primary_key) AS (
    VALUES
        ('stg_customer', 'customer_nsid'),
        ('stg_deleted_records', 'transaction_nsid'),
        ('stg_fx_avg_rate', 'original_currency, target_currency, rate_date'),
        ('stg_item', 'item_nsid'),
        ('stg_item_category', 'item_category_nsid'),
        ('stg_item_pattern', 'item_pattern_nsid'),
        ('stg_sales_budget', 'sales_budget_id'),
        ('stg_subsidiary', 'bu_nsid'),
        ('stg_transaction', 'transaction_nsid'),
        ('stg_transactionline', 'transaction_nsid, transaction_line_nsid')
),
held AS (SELECT table_name, key, count(*) AS holders FROM {{view_keys}} GROUP BY ALL)
SELECT
    table_name,
    primary_key,
    coalesce(sum(holders), 0)::BIGINT AS row_count,
    coalesce(sum(holders) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_key_count,
    count(*) FILTER (holders > 1) AS duplicate_groups
FROM views LEFT JOIN held USING (table_name)
GROUP BY ALL
