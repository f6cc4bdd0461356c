WITH changes AS (
    SELECT DISTINCT transaction_nsid, transaction_date, transaction_last_modified_date
    FROM raw_transaction
),
per_lag AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        date_diff('month', transaction_date, transaction_last_modified_date)::INT AS lag_months,
        count(*) AS change_count,
        count(DISTINCT transaction_nsid) AS transaction_count
    FROM changes
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(change_count) OVER (PARTITION BY month_start ORDER BY lag_months)
        / sum(change_count) OVER (PARTITION BY month_start) AS cumulative_share
FROM per_lag
