WITH cells AS (
    SELECT table_name, column_name, is_text,
        if(is_text, nullif(lower(trim(record ->> column_name, ' ')), ''), record ->> column_name)
            AS value
    FROM {{raw_rows}}
    JOIN {{raw_columns}} USING (table_name)
    SEMI JOIN (FROM duckdb_columns() WHERE data_type IN ('VARCHAR', 'BIGINT'))
        USING (table_name, column_name)
),
counted AS MATERIALIZED (
    SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
sizes AS (
    SELECT table_name, column_name, count(*) AS all_values, sum(n) AS all_rows
    FROM counted
    GROUP BY ALL
)
SELECT
    c.table_name AS child_table, c.column_name AS child_column,
    p.table_name AS parent_table, p.column_name AS parent_column,
    any_value(c.all_values) AS child_values,
    count(*) AS shared_values,
    (any_value(c.all_rows) - sum(c.n))::BIGINT AS orphan_rows,
    any_value(p.all_values / p.all_rows) AS parent_uniqueness
FROM (FROM counted NATURAL JOIN sizes) c
JOIN (FROM counted NATURAL JOIN sizes) p USING (is_text, value)
WHERE c.table_name <> p.table_name
GROUP BY ALL
HAVING 5 * shared_values >= 4 * child_values
