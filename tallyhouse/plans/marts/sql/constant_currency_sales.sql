SELECT
    m.*,
    round(revenue_bu * usd_rate, 2)::DECIMAL(28, 2) AS constant_usd,
    (revenue_usd - constant_usd)::DECIMAL(28, 2) AS fx_effect_usd
FROM (
    SELECT
        bu_currency,
        month_start,
        sum(amount_bu)::DECIMAL(28, 2) AS revenue_bu,
        sum(amount_usd)::DECIMAL(28, 2) AS revenue_usd
    FROM {{revenue_lines}}
    WHERE amount_usd IS NOT NULL
    GROUP BY ALL
) m
LEFT JOIN {{fx_monthly_rates}} r
    ON r.currency = m.bu_currency AND r.month_start = m.month_start - INTERVAL 12 MONTH
