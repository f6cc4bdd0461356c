SELECT * FROM raw_deleted_records
