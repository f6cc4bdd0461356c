-- The date columns of each rate sheet. rate_date is null if the name is no real day.
SELECT *, try_strptime(trim(column_name, ' '), '%d/%m/%Y')::DATE AS rate_date
FROM (
    SELECT delivery_date, file_name, header_line_no, unnest(names) AS column_name
    FROM {{entity_files}}
    WHERE entity = 'fx_avg_rate'
)
WHERE regexp_full_match(column_name, ' *\d\d/\d\d/\d{4} *')
