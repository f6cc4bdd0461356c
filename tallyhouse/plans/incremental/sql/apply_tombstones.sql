SELECT * FROM {{line_versions}} ANTI JOIN raw_deleted_records USING (transaction_nsid)
