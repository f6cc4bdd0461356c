SELECT
    bu_code,
    CASE
        WHEN expected_delivery_date IS NULL THEN 'no_date'
        WHEN DATE '2025-12-31' - expected_delivery_date > 90 THEN 'over_90'
        WHEN DATE '2025-12-31' - expected_delivery_date > 30 THEN '31_90'
        WHEN DATE '2025-12-31' - expected_delivery_date > 0 THEN '1_30'
        ELSE 'not_due'
    END AS age_band,
    count(DISTINCT transaction_nsid) AS order_count,
    count(*) AS line_count,
    count(*) - count(amount_usd) AS unconverted_lines,
    coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS backlog_usd
FROM {{sales_fact}}
WHERE lower(transaction_type) = 'sales order' AND lower(transaction_status) = 'open'
GROUP BY ALL
