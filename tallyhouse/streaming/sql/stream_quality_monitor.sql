SELECT
    date_trunc('month', transaction_line_last_modified_date)::DATE AS month_start,
    count(*) AS line_rows,
    count(*) FILTER (transaction_nsid IS NULL OR transaction_line_nsid IS NULL) AS null_key_rows,
    count(l.item_nsid) - count(i.item_nsid) AS missing_item_rows,
    count(foreign_currency) - count(original_currency) AS missing_rate_rows,
    if(null_key_rows + missing_item_rows + missing_rate_rows = 0, 'PASS', 'FAIL') AS status
FROM {{line_versions}} l
LEFT JOIN (SELECT DISTINCT item_nsid FROM raw_item) i ON i.item_nsid = l.item_nsid
LEFT JOIN (SELECT DISTINCT original_currency FROM {{stg_fx_avg_rate}} WHERE target_currency = 'USD')
    ON original_currency = foreign_currency
GROUP BY month_start
