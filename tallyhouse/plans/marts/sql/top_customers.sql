WITH sums AS (
    SELECT
        bu_commercial_group, year(transaction_date)::INT AS sales_year,
        customer_nsid, customer_name,
        sum(amount_usd)::DECIMAL(28, 2) AS revenue_usd
    FROM {{revenue_lines}}
    WHERE customer_nsid IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING revenue_usd > 0
)
SELECT
    bu_commercial_group,
    sales_year,
    (row_number() OVER (league ORDER BY revenue_usd DESC, customer_nsid))::INT AS place,
    customer_nsid,
    customer_name,
    revenue_usd,
    revenue_usd::DOUBLE / (sum(revenue_usd) OVER league)::DOUBLE AS revenue_share
FROM sums
WINDOW league AS (PARTITION BY bu_commercial_group, sales_year)
QUALIFY place <= 10
