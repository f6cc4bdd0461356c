WITH headers AS MATERIALIZED {{entity_files}},
declared AS MATERIALIZED {{declared_columns}},
dates AS MATERIALIZED {{date_columns}},
named AS (SELECT *, unnest(names) AS column_name FROM headers),
header_faults AS MATERIALIZED (
    SELECT delivery_date, file_name, header_line_no AS line_no, column_name,
        'unknown_column' AS fault
    FROM named ANTI JOIN declared USING (entity, column_name)
    WHERE entity <> 'fx_avg_rate'
    UNION
    SELECT delivery_date, file_name, header_line_no, column_name, 'repeated_column'
    FROM named
    GROUP BY ALL
    HAVING count(*) > 1
    UNION
    SELECT delivery_date, file_name, header_line_no, column_name, 'missing_column'
    FROM headers JOIN declared USING (entity)
    WHERE entity = 'fx_avg_rate' AND NOT list_contains(names, column_name)
    UNION
    SELECT delivery_date, file_name, header_line_no, column_name, 'bad_date_column'
    FROM dates
    WHERE rate_date IS NULL
    UNION
    SELECT delivery_date, file_name, header_line_no, NULL, 'no_date_columns'
    FROM headers ANTI JOIN dates USING (delivery_date, file_name)
    WHERE entity = 'fx_avg_rate'
),
record_faults AS (
    SELECT delivery_date, file_name, line_no, column_name, CASE
        WHEN kind = 'text' THEN if(length(text) > size, 'too_long', NULL)
        WHEN kind = 'bigint' AND as_bigint IS NULL
            OR kind = 'int' AND as_int IS NULL
            OR kind = 'money' AND as_money IS NULL
            OR kind = 'quantity' AND as_quantity IS NULL
            OR kind = 'rate' AND as_rate IS NULL
            OR kind = 'date' AND as_date IS NULL
            OR kind = 'timestamp' AND as_timestamp IS NULL
            OR rate_date IS NOT NULL AND number IS NOT NULL AND as_rate IS NULL
            THEN 'bad_value'
    END AS fault
    FROM {{extract_cells}}
    LEFT JOIN declared USING (entity, column_name)
    LEFT JOIN dates USING (delivery_date, file_name, column_name)
    WHERE text IS NOT NULL
    UNION ALL
    SELECT delivery_date, file_name, line_no, NULL, 'field_count'
    FROM {{extract_records}}
    WHERE malformed
)
SELECT * FROM header_faults
UNION ALL
SELECT *
FROM record_faults ANTI JOIN header_faults USING (delivery_date, file_name)
WHERE fault IS NOT NULL
