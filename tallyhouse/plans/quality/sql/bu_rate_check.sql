WITH rates AS MATERIALIZED {{fx_monthly_rates}}
SELECT
    transaction_nsid, transaction_line_nsid, foreign_currency, bu_currency, bu_rate,
    f.usd_rate::DOUBLE / b.usd_rate::DOUBLE AS expected_rate
FROM {{sales_fact}}
JOIN rates f
    ON f.currency = foreign_currency AND f.month_start = date_trunc('month', transaction_date)
JOIN rates b ON b.currency = bu_currency AND b.month_start = f.month_start
WHERE abs(bu_rate::DECIMAL(38, 8) * b.usd_rate - f.usd_rate) > 0.1 * f.usd_rate::DECIMAL(38, 8)
