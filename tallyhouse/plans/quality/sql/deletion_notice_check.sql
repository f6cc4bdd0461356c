SELECT
    transaction_nsid,
    notices,
    deleted_date,
    coalesce(h.rows, 0) AS header_rows,
    coalesce(l.rows, 0) AS line_rows,
    greatest(h.modified, l.modified) AS last_modified,
    CASE
        WHEN last_modified::DATE > deleted_date THEN 'changed_afterwards'
        WHEN header_rows + line_rows > 0 THEN 'still_listed'
        ELSE 'gone'
    END AS finding
FROM (
    SELECT transaction_nsid, count(*) AS notices, max(deleted_date) AS deleted_date
    FROM raw_deleted_records
    WHERE transaction_nsid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT transaction_nsid, count(*) AS rows, max(transaction_last_modified_date) AS modified
    FROM raw_transaction
    GROUP BY ALL
) h USING (transaction_nsid)
LEFT JOIN (
    SELECT transaction_nsid, count(*) AS rows, max(transaction_line_last_modified_date) AS modified
    FROM raw_transactionline
    GROUP BY ALL
) l USING (transaction_nsid)
