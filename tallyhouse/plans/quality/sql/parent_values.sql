-- For each check, the value that each parent row offers.
SELECT *
FROM (
    SELECT 1 AS check_no, transaction_nsid::TEXT AS value FROM raw_transaction
    UNION ALL SELECT 2, item_nsid::TEXT FROM raw_item
    UNION ALL SELECT 3, customer_nsid::TEXT FROM raw_customer
    UNION ALL SELECT 4, item_category_nsid::TEXT FROM raw_item_category
    UNION ALL SELECT 5, item_pattern_nsid::TEXT FROM raw_item_pattern
    UNION ALL SELECT 6, bu_nsid::TEXT FROM raw_subsidiary
    UNION ALL SELECT 7, bu_code FROM {{stg_subsidiary}}
    UNION ALL SELECT unnest([8, 9]), original_currency
        FROM {{stg_fx_avg_rate}} WHERE target_currency = 'USD'
)
WHERE value IS NOT NULL
