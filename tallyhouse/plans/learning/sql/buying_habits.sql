-- The measures by which customers are segmented.
SELECT
    customer_nsid,
    (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
    count(DISTINCT transaction_nsid) AS invoice_count,
    sum(amount_usd)::DECIMAL(28, 2) AS invoiced_usd
FROM {{sales_fact}}
WHERE lower(transaction_type) = 'invoice' AND customer_nsid IS NOT NULL AND amount_usd > 0
GROUP BY customer_nsid
