WITH actual AS (
    SELECT lower(customer_name) AS customer_key, bu_code, month_start, sum(amount_usd) AS usd
    FROM {{revenue_lines}}
    WHERE month_start IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
),
budget AS (
    SELECT lower(customer_name) AS customer_key, bu_code, month_start, sum(amount_usd) AS usd
    FROM {{budget_fact}}
    WHERE lower(budget_version) = 'plan' AND month_start IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(a.customer_key, b.customer_key) AS customer_key,
    coalesce(a.bu_code, b.bu_code) AS bu_code,
    coalesce(a.month_start, b.month_start) AS month_start,
    coalesce(a.usd, 0)::DECIMAL(28, 2) AS actual_usd,
    coalesce(b.usd, 0)::DECIMAL(28, 2) AS budget_usd,
    (actual_usd - budget_usd)::DECIMAL(28, 2) AS variance_usd,
    actual_usd::DOUBLE / nullif(budget_usd, 0)::DOUBLE AS attainment
FROM actual a
FULL JOIN budget b
    ON a.customer_key IS NOT DISTINCT FROM b.customer_key
    AND a.bu_code IS NOT DISTINCT FROM b.bu_code
    AND a.month_start = b.month_start
