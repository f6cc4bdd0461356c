SELECT
    table_name,
    column_name,
    count(record) AS row_count,
    count(record) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(value, ' ') NOT IN ('', value)), NULL) AS padded_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM (
    SELECT *, record ->> column_name AS value
    FROM {{raw_columns}} LEFT JOIN {{raw_rows}} USING (table_name)
)
GROUP BY table_name, column_name, is_text
