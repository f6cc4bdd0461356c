WITH missing AS MATERIALIZED {{missing_values}},
sound_transactions AS (
    SELECT transaction_nsid
    FROM raw_transaction
    WHERE NOT EXISTS (FROM missing WHERE check_no = 3 AND value = customer_nsid::TEXT)
        AND NOT EXISTS (FROM missing WHERE check_no = 6 AND value = bu_nsid::TEXT)
),
sound_items AS (
    SELECT item_nsid
    FROM raw_item
    WHERE NOT EXISTS (FROM missing WHERE check_no = 4 AND value = item_category_nsid::TEXT)
        AND NOT EXISTS (FROM missing WHERE check_no = 5 AND value = item_pattern_nsid::TEXT)
),
judged AS (
    SELECT transaction_nsid, transaction_line_nsid, item_nsid, CASE
        WHEN l.transaction_nsid IS NULL OR transaction_line_nsid IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM raw_transaction WHERE transaction_nsid = l.transaction_nsid)
            THEN 'missing_transaction'
        WHEN NOT EXISTS (FROM sound_transactions WHERE transaction_nsid = l.transaction_nsid)
            THEN 'bad_transaction'
        WHEN l.item_nsid IS NULL THEN NULL
        WHEN NOT EXISTS (FROM raw_item WHERE item_nsid = l.item_nsid) THEN 'missing_item'
        WHEN NOT EXISTS (FROM sound_items WHERE item_nsid = l.item_nsid) THEN 'bad_item'
    END AS reason
    FROM raw_transactionline l
)
SELECT * FROM judged WHERE reason IS NOT NULL
