WITH staged AS (
    SELECT 'stg_customer' AS table_name, to_json(t) AS record FROM {{stg_customer}} t
    UNION ALL SELECT 'stg_fx_avg_rate', to_json(t) FROM {{stg_fx_avg_rate}} t
    UNION ALL SELECT 'stg_item', to_json(t) FROM {{stg_item}} t
    UNION ALL SELECT 'stg_item_category', to_json(t) FROM {{stg_item_category}} t
    UNION ALL SELECT 'stg_item_pattern', to_json(t) FROM {{stg_item_pattern}} t
    UNION ALL SELECT 'stg_sales_budget', to_json(t) FROM {{stg_sales_budget}} t
    UNION ALL SELECT 'stg_subsidiary', to_json(t) FROM {{stg_subsidiary}} t
    UNION ALL SELECT 'stg_transaction', to_json(t) FROM {{stg_transaction}} t
    UNION ALL SELECT 'stg_transactionline', to_json(t) FROM {{stg_transactionline}} t
),
spellings AS (
    SELECT s.table_name, column_name, record ->> column_name AS spelling, count(*) AS row_count
    FROM staged s JOIN {{raw_columns}} c ON s.table_name[5:] = c.table_name[5:]
    WHERE is_text AND spelling IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    first(spelling) OVER alike AS usual_spelling,
    first(row_count) OVER alike AS usual_row_count
FROM spellings
WHERE NOT regexp_full_match(spelling, '[\t\n\r\p{Z}]+')
WINDOW alike AS (
    PARTITION BY
        table_name, column_name, lower(trim(regexp_replace(spelling, '[\t\n\r\p{Z}]+', ' ', 'g')))
    ORDER BY row_count DESC, length(spelling), spelling
)
QUALIFY spelling <> usual_spelling
