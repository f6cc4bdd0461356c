SELECT * EXCLUDE (delivery_date, file_name, line_no), delivery_date, file_name AS source_file_name
FROM {{delivered_transactions}}
WHERE delivery_date = (
    SELECT max(delivery_date) FROM {{well_formed_files}} WHERE entity = 'transaction'
)
