-- Each field of each record of the right width, read as every type that it could have.
WITH cells AS (
    SELECT
        delivery_date, file_name, entity, line_no,
        generate_subscripts(names, 1) AS ordinal,
        unnest(names) AS column_name,
        unnest(fields) AS text
    FROM {{extract_records}}
    WHERE NOT malformed
),
spelled AS (
    SELECT
        *,
        if(regexp_full_match(text, '-?\d+'), text, NULL) AS whole,
        if(regexp_full_match(text, '-?\d+(\.\d*)?'), text, NULL) AS number,
        if(regexp_full_match(text, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'), text, NULL) AS day,
        if(regexp_full_match(text, '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d'), text, NULL)
            AS moment
    FROM cells
)
SELECT
    * EXCLUDE (whole, day, moment),
    try_cast(whole AS BIGINT) AS as_bigint,
    try_cast(whole AS INT) AS as_int,
    try_cast(number AS DECIMAL(18, 2)) AS as_money,
    try_cast(number AS DECIMAL(18, 4)) AS as_quantity,
    try_cast(number AS DECIMAL(18, 8)) AS as_rate,
    try_strptime(day, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS as_date,
    try_strptime(moment, ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS as_timestamp
FROM spelled
