WITH quotes AS MATERIALIZED (SELECT * FROM {{monthly_quotes}} WHERE target = 'USD'),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM quotes
)
SELECT currency, month_start, arg_max(rate, month) AS usd_rate, max(month) AS quoted_month
FROM months JOIN quotes ON month <= month_start
GROUP BY ALL
UNION ALL
SELECT 'USD', month_start, 1::DECIMAL(18, 8), month_start FROM months
