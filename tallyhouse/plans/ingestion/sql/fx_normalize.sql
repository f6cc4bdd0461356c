WITH cells AS MATERIALIZED (
    FROM {{extract_cells}} SEMI JOIN {{well_formed_files}} USING (delivery_date, file_name)
    WHERE entity = 'fx_avg_rate'
),
currencies AS (
    SELECT
        delivery_date,
        line_no,
        max(text) FILTER (column_name = 'original_currency') AS original_currency,
        max(text) FILTER (column_name = 'target_currency') AS target_currency
    FROM cells
    GROUP BY ALL
)
SELECT currencies.*, rate_date, as_rate AS avg_rate
FROM cells
JOIN {{date_columns}} USING (delivery_date, file_name, column_name)
JOIN currencies USING (delivery_date, line_no)
