-- What ingestion does with each entity file: a run loads them by entity until one is faulty.
WITH judged AS (
    SELECT
        f.*,
        good.entity IS NULL AS is_faulty,
        f.record_count * coalesce(date_count, 1) AS row_count
    FROM {{entity_files}} f
    LEFT JOIN {{well_formed_files}} good USING (delivery_date, file_name)
    LEFT JOIN (
        SELECT delivery_date, file_name, count(*) AS date_count FROM {{date_columns}} GROUP BY ALL
    ) USING (delivery_date, file_name)
)
SELECT *, NOT bool_or(is_faulty) OVER (PARTITION BY delivery_date ORDER BY entity) AS is_loaded
FROM judged
