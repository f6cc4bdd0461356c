WITH monthly AS (
    SELECT
        item_pattern,
        calendar_month::INT AS calendar_month,
        sum(if(month(transaction_date) = calendar_month, quantity, 0))::DECIMAL(28, 4)
            AS net_quantity
    FROM (SELECT *, unnest(range(1, 13)) AS calendar_month FROM {{revenue_lines}})
    WHERE item_pattern IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN sum(net_quantity) OVER pattern > 0
        THEN 12 * net_quantity::DOUBLE / (sum(net_quantity) OVER pattern)::DOUBLE
    END AS seasonal_index
FROM monthly
WINDOW pattern AS (PARTITION BY item_pattern)
