SELECT
    customer_name, bu_code, budget_version, budget_date,
    count(*) AS duplicate_count,
    count(DISTINCT sales_amount_bu_currency) AS distinct_amounts,
    min(sales_budget_id) AS first_id,
    max(sales_budget_id) AS last_id
FROM {{stg_sales_budget}}
GROUP BY ALL
HAVING count(*) > 1
