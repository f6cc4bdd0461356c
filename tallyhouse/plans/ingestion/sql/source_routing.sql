WITH entities AS (SELECT DISTINCT entity FROM {{declared_columns}}),
files AS (
    SELECT
        *,
        entity IS NOT NULL
            AND file_name = max(file_name) OVER (PARTITION BY delivery_date, entity) AS loads
    FROM (SELECT DISTINCT delivery_date, file_name FROM extract_lines)
    LEFT JOIN entities ON lower(file_name) = entity || '.csv'
    WHERE lower(file_name) LIKE '%.csv' AND file_name NOT LIKE '%/%'
)
SELECT
    delivery_date,
    file_name AS source_file_name,
    if(loads, 'raw_' || entity, NULL) AS table_name,
    if(loads, 'LOAD', 'SKIP') AS action
FROM files
UNION ALL
SELECT delivery_date, NULL, 'raw_' || entity, 'MISSING'
FROM (
    SELECT delivery_date, unnest((SELECT list(entity) FROM entities)) AS entity
    FROM (SELECT DISTINCT delivery_date FROM extract_lines)
)
ANTI JOIN files USING (delivery_date, entity)
