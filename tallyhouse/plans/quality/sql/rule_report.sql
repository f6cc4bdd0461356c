WITH verdicts (table_name, rule_name, broken) AS (
    SELECT 'stg_transaction', 'Delivery expected before the transaction date',
        list(expected_delivery_date < transaction_date) FROM raw_transaction
    UNION ALL
    SELECT 'stg_transactionline', 'Quantity and amount of opposite sign',
        list(sign(quantity) * sign(foreign_amount) = -1) FROM raw_transactionline
    UNION ALL
    SELECT 'stg_transactionline', 'Booked at a rate that is not positive',
        list(bu_rate <= 0) FROM raw_transactionline
    UNION ALL
    SELECT 'stg_sales_budget', 'Budget date outside the budget year',
        list(year(budget_date) <> budget_year) FROM raw_sales_budget
    UNION ALL
    SELECT 'stg_fx_avg_rate', 'Average rate that is not positive',
        list(avg_rate <= 0) FROM raw_fx_avg_rate
)
SELECT
    table_name,
    rule_name,
    coalesce(list_count(broken), 0) AS judged_rows,
    coalesce(len([verdict FOR verdict IN broken IF verdict]), 0) AS violation_count,
    if(violation_count = 0, 'PASS', 'FAIL') AS status
FROM verdicts
