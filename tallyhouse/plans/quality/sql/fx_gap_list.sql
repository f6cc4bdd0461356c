SELECT
    if(check_no = 8, 'transactionline', 'sales_budget') AS source,
    value AS currency,
    child_rows AS row_count
FROM {{missing_values}}
WHERE check_no > 7
