SELECT * REPLACE (
    nullif(trim(customer_name, ' '), '') AS customer_name,
    nullif(trim(customer_tier, ' '), '') AS customer_tier
)
FROM raw_customer
