SELECT
    bu_nsid,
    (row_number() OVER (PARTITION BY bu_nsid ORDER BY sha256('audit-1:' || transaction_nsid)))::INT
        AS draw_no,
    transaction_nsid,
    count(*) OVER (PARTITION BY bu_nsid) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM (SELECT DISTINCT bu_nsid, transaction_nsid FROM raw_transaction)
WHERE transaction_nsid IS NOT NULL
QUALIFY draw_no <= 25
