-- The runs of an ingestion of the whole archive, without their ids, times and error texts.
SELECT
    delivery_date,
    if(bool_or(is_faulty), 'FAILED', 'SUCCESS') AS status,
    arg_min(file_name, entity) FILTER (is_faulty) AS failed_file,
    (count(*) FILTER (is_loaded))::INT AS tables_loaded,
    coalesce(sum(row_count) FILTER (is_loaded), 0)::BIGINT AS rows_loaded
FROM (SELECT DISTINCT delivery_date FROM extract_lines)
LEFT JOIN {{file_outcomes}} USING (delivery_date)
GROUP BY delivery_date
