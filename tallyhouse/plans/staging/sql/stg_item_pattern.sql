SELECT * REPLACE (nullif(trim(item_pattern, ' '), '') AS item_pattern) FROM raw_item_pattern
