WITH newest AS (
    SELECT
        'stg_transactionline' AS table_name, transaction_nsid, transaction_line_nsid,
        transaction_line_last_modified_date AS modified,
        ['item_nsid', 'quantity', 'foreign_amount', 'foreign_currency', 'bu_rate'] AS names,
        [item_nsid::TEXT, quantity::TEXT, foreign_amount::TEXT, foreign_currency, bu_rate::TEXT]
            AS texts
    FROM {{stg_transactionline}}
    WHERE transaction_nsid IS NOT NULL AND transaction_line_nsid IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY transaction_nsid, transaction_line_nsid ORDER BY modified DESC
    )
    UNION ALL
    SELECT
        'stg_transaction', transaction_nsid, NULL, transaction_last_modified_date AS modified,
        ['bu_nsid', 'customer_nsid', 'transaction_type', 'transaction_status',
            'transaction_number', 'transaction_date', 'expected_delivery_date'],
        [bu_nsid::TEXT, customer_nsid::TEXT, transaction_type, transaction_status,
            transaction_number, transaction_date::TEXT, expected_delivery_date::TEXT]
    FROM {{stg_transaction}}
    WHERE transaction_nsid IS NOT NULL
    QUALIFY 1 = rank() OVER (PARTITION BY transaction_nsid ORDER BY modified DESC)
),
disputes AS (
    SELECT * EXCLUDE (names, texts, text), count(*) AS tied_rows
    FROM (
        SELECT
            *,
            generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(texts) AS text
        FROM newest
    )
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
)
SELECT * EXCLUDE (place, name), string_agg(name, ', ' ORDER BY place) AS disputed_columns
FROM disputes
GROUP BY ALL
