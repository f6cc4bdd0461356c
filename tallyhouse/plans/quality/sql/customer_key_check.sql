SELECT 'Total rows' AS check_name, NULL::BIGINT AS customer_nsid, count(*) AS row_count
FROM raw_customer
UNION ALL
SELECT 'NULL primary keys', NULL, count(*) - count(customer_nsid) FROM raw_customer
UNION ALL
SELECT 'Duplicate primary keys', customer_nsid, count(*) AS holders
FROM raw_customer
GROUP BY ALL
HAVING holders > 1
