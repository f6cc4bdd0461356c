SELECT * REPLACE (
    nullif(trim(item_category, ' '), '') AS item_category,
    nullif(trim(item_sub_category, ' '), '') AS item_sub_category
)
FROM raw_item_category
