SELECT *
FROM {{line_versions}} ANTI JOIN raw_transaction USING (transaction_nsid)
WHERE transaction_nsid IS NOT NULL
