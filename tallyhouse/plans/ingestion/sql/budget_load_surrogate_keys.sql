WITH last_load AS (
    SELECT
        max(delivery_date) AS delivery_date,
        sum(record_count) - arg_max(record_count, delivery_date) AS ids_given
    FROM {{well_formed_files}}
    WHERE entity = 'sales_budget'
)
SELECT
    (ids_given + row_number() OVER (ORDER BY line_no))::BIGINT AS sales_budget_id,
    max(text) FILTER (column_name = 'customer_name') AS customer_name,
    max(text) FILTER (column_name = 'bu_code') AS bu_code,
    max(text) FILTER (column_name = 'bu_currency') AS bu_currency,
    max(as_int) FILTER (column_name = 'budget_year') AS budget_year,
    max(text) FILTER (column_name = 'budget_version') AS budget_version,
    max(as_date) FILTER (column_name = 'budget_date') AS budget_date,
    max(as_money) FILTER (column_name = 'sales_amount_bu_currency') AS sales_amount_bu_currency,
    file_name AS source_file_name
FROM {{extract_cells}} JOIN last_load USING (delivery_date)
WHERE entity = 'sales_budget'
GROUP BY file_name, line_no, ids_given
