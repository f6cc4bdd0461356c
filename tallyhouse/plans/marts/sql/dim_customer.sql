SELECT
    customer_nsid,
    first(customer_name ORDER BY customer_name DESC, customer_tier DESC) AS customer_name,
    first(customer_tier ORDER BY customer_name DESC, customer_tier DESC) AS customer_tier,
    count(*) AS source_rows,
    count(DISTINCT [customer_name, customer_tier]) > 1 AS has_conflict
FROM {{stg_customer}}
WHERE customer_nsid IS NOT NULL
GROUP BY customer_nsid
