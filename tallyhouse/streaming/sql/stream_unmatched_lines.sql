SELECT transaction_nsid, transaction_line_nsid, transaction_line_last_modified_date
FROM raw_transactionline l
WHERE transaction_nsid IS NOT NULL
    AND transaction_line_last_modified_date IS NOT NULL
    AND NOT EXISTS (
        FROM raw_transaction h
        WHERE h.transaction_nsid = l.transaction_nsid
            AND transaction_last_modified_date
                BETWEEN transaction_line_last_modified_date - INTERVAL 720 HOUR
                AND transaction_line_last_modified_date + INTERVAL 720 HOUR
    )
