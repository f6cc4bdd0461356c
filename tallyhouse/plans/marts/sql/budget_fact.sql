SELECT
    sales_budget_id, customer_name, b.bu_code, bu_commercial_group, b.bu_currency, budget_version,
    date_trunc('month', budget_date)::DATE AS month_start,
    sales_amount_bu_currency,
    try_cast(round(sales_amount_bu_currency::DECIMAL(38, 2) * usd_rate, 2) AS DECIMAL(18, 2))
        AS amount_usd
FROM {{stg_sales_budget}} b
LEFT JOIN (FROM {{dim_subsidiary}} WHERE is_code_lead) USING (bu_code)
LEFT JOIN {{fx_monthly_rates}} r
    ON r.currency = b.bu_currency AND r.month_start = date_trunc('month', budget_date)
