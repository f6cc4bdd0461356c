SELECT
    table_name,
    column_name,
    key_value,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS non_null_rows,
    count(*) AS estimated_rows
FROM {{join_values}}
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY estimated_rows * 100 >= non_null_rows
