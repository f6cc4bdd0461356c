SELECT
    i.* EXCLUDE (run_id, ingestion_timestamp, source_file_name),
    item_category,
    item_sub_category,
    item_pattern
FROM (
    SELECT DISTINCT ON (item_nsid) * FROM {{stg_item}} WHERE item_nsid IS NOT NULL ORDER BY ALL DESC
) i
LEFT JOIN (
    SELECT DISTINCT ON (item_category_nsid) * FROM {{stg_item_category}} ORDER BY ALL DESC
) USING (item_category_nsid)
LEFT JOIN (
    SELECT DISTINCT ON (item_pattern_nsid) * FROM {{stg_item_pattern}} ORDER BY ALL DESC
) USING (item_pattern_nsid)
