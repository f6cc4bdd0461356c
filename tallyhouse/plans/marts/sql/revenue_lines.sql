-- The invoice and credit lines of the sales fact, with their month.
SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
FROM {{sales_fact}}
WHERE lower(transaction_type) IN ('invoice', 'credit note')
