WITH used AS (
    SELECT foreign_currency AS currency, month_start, count(*) AS line_rows
    FROM {{stg_transactionline}}
    JOIN (
        SELECT DISTINCT transaction_nsid, date_trunc('month', transaction_date)::DATE AS month_start
        FROM raw_transaction
        WHERE transaction_date IS NOT NULL
    ) USING (transaction_nsid)
    WHERE foreign_currency <> 'USD'
    GROUP BY ALL
),
quotes AS (
    SELECT original_currency AS quoted, date_trunc('month', rate_date) AS month, avg_rate
    FROM {{stg_fx_avg_rate}}
    WHERE target_currency = 'USD'
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM quotes WHERE quoted = currency) THEN 'never_quoted'
    WHEN NOT EXISTS (FROM quotes WHERE quoted = currency AND month = month_start)
        THEN 'month_missing'
    ELSE 'rate_unusable'
END AS reason
FROM used
WHERE NOT EXISTS (FROM quotes WHERE quoted = currency AND month = month_start AND avg_rate > 0)
