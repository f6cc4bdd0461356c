-- Every row of every raw table as a JSON object.
SELECT 'raw_customer' AS table_name, to_json(t) AS record FROM raw_customer t
UNION ALL SELECT 'raw_deleted_records', to_json(t) FROM raw_deleted_records t
UNION ALL SELECT 'raw_fx_avg_rate', to_json(t) FROM raw_fx_avg_rate t
UNION ALL SELECT 'raw_item', to_json(t) FROM raw_item t
UNION ALL SELECT 'raw_item_category', to_json(t) FROM raw_item_category t
UNION ALL SELECT 'raw_item_pattern', to_json(t) FROM raw_item_pattern t
UNION ALL SELECT 'raw_sales_budget', to_json(t) FROM raw_sales_budget t
UNION ALL SELECT 'raw_subsidiary', to_json(t) FROM raw_subsidiary t
UNION ALL SELECT 'raw_transaction', to_json(t) FROM raw_transaction t
UNION ALL SELECT 'raw_transactionline', to_json(t) FROM raw_transactionline t
UNION ALL SELECT 'raw_user_rls', to_json(t) FROM raw_user_rls t
