-- The rows of the forecast, without the forecast itself.
SELECT
    bu_nsid,
    target::DATE AS month_start,
    sum(if(r.month_start = target, amount_usd, 0))::DECIMAL(28, 2) AS actual_usd,
    sum(if(r.month_start BETWEEN '2024-07-01' AND '2025-06-01', amount_usd, 0))::DOUBLE / 12
        AS baseline_usd
FROM (
    SELECT
        *,
        unnest(generate_series(DATE '2025-07-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS target
    FROM {{revenue_lines}}
    WHERE amount_usd IS NOT NULL
) r
GROUP BY bu_nsid, target
HAVING min(transaction_date) < '2025-07-01'
