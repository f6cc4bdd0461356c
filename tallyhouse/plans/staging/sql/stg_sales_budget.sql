SELECT * REPLACE (
    nullif(trim(customer_name, ' '), '') AS customer_name,
    nullif(upper(replace(trim(bu_code, ' '), 'ß', 'ss')), '') AS bu_code,
    nullif(upper(replace(trim(bu_currency, ' '), 'ß', 'ss')), '') AS bu_currency,
    nullif(trim(budget_version, ' '), '') AS budget_version
)
FROM raw_sales_budget
