SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM {{dim_customer}}
UNION ALL SELECT 'dim_item', count(*) FROM {{dim_item}}
UNION ALL SELECT 'dim_subsidiary', count(*) FROM {{dim_subsidiary}}
UNION ALL SELECT 'monthly_rates', count(*) FROM {{fx_monthly_rates}}
UNION ALL SELECT 'grants', count(*) FROM {{access_grants}}
UNION ALL SELECT 'budget_fact', count(*) FROM {{budget_fact}}
UNION ALL SELECT 'sales_fact', count(*) FROM {{sales_fact}}
