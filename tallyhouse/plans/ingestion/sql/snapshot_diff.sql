WITH days AS MATERIALIZED (
    SELECT delivery_date, lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_date
    FROM {{well_formed_files}}
    WHERE entity = 'transaction'
),
record_sets AS MATERIALIZED (
    SELECT delivery_date AS day, transaction_nsid, list_sort(list(DISTINCT record)) AS records
    FROM (
        SELECT
            *,
            json_array(*COLUMNS(* EXCLUDE (delivery_date, file_name, line_no)))::TEXT AS record
        FROM {{delivered_transactions}}
    )
    WHERE transaction_nsid IS NOT NULL
    GROUP BY delivery_date, transaction_nsid
)
SELECT
    delivery_date,
    transaction_nsid,
    CASE
        WHEN was.records IS NULL THEN 'INSERT'
        WHEN now.records IS NULL THEN 'DELETE'
        ELSE 'UPDATE'
    END AS change_type,
    coalesce(len(was.records), 0) AS old_records,
    coalesce(len(now.records), 0) AS new_records
FROM (FROM days JOIN record_sets ON day = previous_date) was
FULL JOIN (FROM days JOIN record_sets ON day = delivery_date) now
    USING (delivery_date, transaction_nsid)
WHERE was.records IS DISTINCT FROM now.records
