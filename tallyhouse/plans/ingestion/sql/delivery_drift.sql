WITH paired AS (
    SELECT
        *,
        lag(delivery_date) OVER earlier AS previous_date,
        record_count - lag(record_count) OVER earlier AS record_change,
        lag(names) OVER earlier AS before
    FROM {{entity_files}}
    WINDOW earlier AS (PARTITION BY entity ORDER BY delivery_date)
),
compared AS (
    SELECT
        delivery_date,
        entity,
        list_sort(list_distinct([n FOR n IN names IF NOT list_contains(before, n)])) AS added,
        list_sort(list_distinct([n FOR n IN before IF NOT list_contains(names, n)])) AS removed,
        [n FOR n, i IN names IF list_position(names, n) = i AND list_contains(before, n)]
            <> [n FOR n, i IN before IF list_position(before, n) = i AND list_contains(names, n)]
            AS reordered
    FROM paired
    WHERE previous_date IS NOT NULL
)
SELECT
    delivery_date, entity, record_count, previous_date, record_change,
    if(added = [], '', array_to_string(added, ';')) AS added_columns,
    if(removed = [], '', array_to_string(removed, ';')) AS removed_columns,
    reordered
FROM paired LEFT JOIN compared USING (delivery_date, entity)
