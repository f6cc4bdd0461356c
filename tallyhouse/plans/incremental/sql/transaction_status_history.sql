WITH states AS (
    SELECT
        transaction_nsid,
        transaction_last_modified_date AS valid_from,
        max(transaction_status) AS transaction_status
    FROM {{stg_transaction}}
    WHERE transaction_nsid IS NOT NULL AND transaction_last_modified_date IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM states
    WINDOW versions AS (PARTITION BY transaction_nsid ORDER BY valid_from)
    QUALIFY row_number() OVER versions = 1
        OR transaction_status IS DISTINCT FROM lag(transaction_status) OVER versions
)
SELECT
    transaction_nsid,
    (row_number() OVER periods)::INT AS period_no,
    transaction_status,
    valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY transaction_nsid ORDER BY valid_from)
