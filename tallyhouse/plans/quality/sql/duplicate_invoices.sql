WITH invoices AS (
    SELECT
        transaction_nsid, customer_nsid, transaction_date,
        list_sort(list(
            json_array(item_nsid, quantity::TEXT, foreign_amount::TEXT, foreign_currency)::TEXT
        )) AS lines
    FROM {{transaction_merge}} JOIN {{transactionline_upsert}} USING (transaction_nsid)
    WHERE lower(transaction_type) = 'invoice'
        AND customer_nsid IS NOT NULL
        AND transaction_date IS NOT NULL
    GROUP BY transaction_nsid, customer_nsid, transaction_date
)
SELECT
    transaction_nsid,
    min(transaction_nsid) OVER alike AS first_transaction_nsid,
    count(*) OVER alike AS group_size,
    len(lines) AS line_count
FROM invoices
WINDOW alike AS (PARTITION BY customer_nsid, transaction_date, lines)
QUALIFY group_size > 1
