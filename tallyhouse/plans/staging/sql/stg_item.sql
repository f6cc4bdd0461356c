SELECT * REPLACE (
    nullif(trim(item_name, ' '), '') AS item_name,
    nullif(trim(item_code, ' '), '') AS item_code,
    nullif(trim(item_type, ' '), '') AS item_type,
    nullif(trim(project_code, ' '), '') AS project_code
)
FROM raw_item
