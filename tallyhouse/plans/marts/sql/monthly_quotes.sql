-- The last positive rate of each currency pair and month.
SELECT
    original_currency AS currency,
    target_currency AS target,
    date_trunc('month', rate_date)::DATE AS month,
    first(avg_rate ORDER BY rate_date DESC, avg_rate DESC) AS rate
FROM {{stg_fx_avg_rate}}
WHERE original_currency <> target_currency AND rate_date IS NOT NULL AND avg_rate > 0
GROUP BY ALL
