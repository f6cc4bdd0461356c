SELECT
    delivery_date,
    file_name,
    line_no,
    if(malformed, NULL, fields[list_position(names, 'customer_nsid')]) AS customer_nsid,
    if(malformed, NULL, fields[list_position(names, 'customer_name')]) AS customer_name,
    if(malformed, NULL, fields[list_position(names, 'customer_tier')]) AS customer_tier,
    malformed
FROM {{extract_records}}
WHERE entity = 'customer'
