SELECT
    transaction_nsid, transaction_status, first_modified, last_modified,
    notices.transaction_nsid IS NOT NULL AS is_deleted,
    deleted_date
FROM (
    SELECT
        transaction_nsid,
        first(
            transaction_status ORDER BY transaction_last_modified_date DESC, transaction_status DESC
        ) AS transaction_status,
        min(transaction_last_modified_date) AS first_modified,
        max(transaction_last_modified_date) AS last_modified
    FROM {{stg_transaction}}
    GROUP BY transaction_nsid
)
FULL JOIN (
    SELECT transaction_nsid, min(deleted_date) AS deleted_date FROM raw_deleted_records GROUP BY ALL
) notices USING (transaction_nsid)
WHERE transaction_nsid IS NOT NULL
