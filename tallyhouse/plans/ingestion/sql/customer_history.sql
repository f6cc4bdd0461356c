WITH days AS MATERIALIZED (
    SELECT
        delivery_date,
        row_number() OVER (ORDER BY delivery_date) AS snapshot_no,
        lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
    FROM {{well_formed_files}}
    WHERE entity = 'customer'
),
records AS (
    SELECT
        delivery_date,
        max(as_bigint) FILTER (column_name = 'customer_nsid') AS customer_nsid,
        nullif(trim(max(text) FILTER (column_name = 'customer_name'), ' '), '') AS customer_name,
        nullif(trim(max(text) FILTER (column_name = 'customer_tier'), ' '), '') AS customer_tier
    FROM {{extract_cells}}
    WHERE entity = 'customer'
    GROUP BY delivery_date, line_no
),
stretches AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY customer_nsid, customer_name, customer_tier ORDER BY snapshot_no
    ) AS stretch
    FROM (SELECT DISTINCT ON (delivery_date, customer_nsid) * FROM records ORDER BY ALL DESC)
    JOIN days USING (delivery_date)
    WHERE customer_nsid IS NOT NULL
)
SELECT
    customer_nsid,
    customer_name,
    customer_tier,
    min(delivery_date) AS valid_from,
    last(next_date ORDER BY delivery_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM stretches
GROUP BY customer_nsid, customer_name, customer_tier, stretch
