SELECT
    transaction_nsid, transaction_line_nsid, transaction_type, transaction_status,
    transaction_date, expected_delivery_date, customer_nsid, customer_name,
    bu_nsid, bu_code, bu_currency, bu_commercial_group,
    item_nsid, item_type, item_category, item_pattern,
    quantity, foreign_currency, foreign_amount, bu_rate,
    try_cast(round(foreign_amount::DECIMAL(38, 2) * bu_rate, 2) AS DECIMAL(18, 2)) AS amount_bu,
    try_cast(round(amount_bu::DECIMAL(38, 2) * usd_rate, 2) AS DECIMAL(18, 2)) AS amount_usd
FROM {{transactionline_upsert}}
JOIN {{transaction_merge}} USING (transaction_nsid)
LEFT JOIN {{dim_customer}} USING (customer_nsid)
LEFT JOIN {{dim_subsidiary}} USING (bu_nsid)
LEFT JOIN {{dim_item}} USING (item_nsid)
LEFT JOIN {{fx_monthly_rates}}
    ON currency = bu_currency AND month_start = date_trunc('month', transaction_date)
