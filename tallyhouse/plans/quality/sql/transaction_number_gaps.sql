WITH present AS (
    SELECT DISTINCT
        upper(split_part(transaction_number, '-', 1)) AS series,
        try_cast(split_part(transaction_number, '-', 2) AS BIGINT) AS number
    FROM {{stg_transaction}}
    WHERE regexp_full_match(transaction_number, '[A-Za-z]+-[0-9]{1,18}')
)
SELECT series, number + 1 AS gap_start, after - 1 AS gap_end, after - number - 1 AS missing_count
FROM (SELECT *, lead(number) OVER (PARTITION BY series ORDER BY number) AS after FROM present)
WHERE after > number + 1
