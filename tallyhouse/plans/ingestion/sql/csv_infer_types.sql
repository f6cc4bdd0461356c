SELECT
    delivery_date,
    file_name,
    ordinal::INT AS ordinal,
    header.column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(number) THEN 'double'
        WHEN count(as_date) THEN 'date'
        WHEN count(as_timestamp) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count
FROM (
    SELECT *, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name
    FROM {{entity_files}}
) header
LEFT JOIN {{extract_cells}} USING (delivery_date, file_name, ordinal)
GROUP BY ALL
