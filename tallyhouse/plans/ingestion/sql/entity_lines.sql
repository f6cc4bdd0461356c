-- The header and the records of each entity file, split into fields.
SELECT
    delivery_date,
    file_name,
    table_name[5:] AS entity,
    line_no,
    line_text,
    line_no = min(line_no) OVER (PARTITION BY delivery_date, file_name) AS is_header,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
FROM extract_lines
JOIN (
    SELECT delivery_date, source_file_name AS file_name, table_name
    FROM {{source_routing}}
    WHERE action = 'LOAD'
) USING (delivery_date, file_name)
QUALIFY is_header OR trim(line_text, ' ') <> ''
