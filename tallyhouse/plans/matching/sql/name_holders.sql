-- Each customer id with the match key of each of its names.
SELECT DISTINCT customer_nsid, translate(lower(customer_name), ' .,', '') AS key
FROM raw_customer
WHERE customer_nsid IS NOT NULL AND key <> ''
