-- Each entity file with its header's names and its number of records.
SELECT
    delivery_date,
    file_name,
    entity,
    min(line_no) AS header_line_no,
    arg_min(fields, line_no) AS names,
    count(*) - 1 AS record_count
FROM {{entity_lines}}
GROUP BY ALL
