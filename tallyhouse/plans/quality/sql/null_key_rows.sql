SELECT * FROM {{line_versions}} WHERE transaction_nsid IS NULL OR transaction_line_nsid IS NULL
