WITH lineage AS MATERIALIZED (
    SELECT
        table_name,
        record ->> 'run_id' AS run_id,
        (record ->> 'ingestion_timestamp')::TIMESTAMP AS loaded_at
    FROM {{raw_rows}}
),
last_runs AS (
    SELECT table_name, first(run_id ORDER BY loaded_at DESC NULLS LAST, run_id DESC) AS last_run_id
    FROM lineage
    WHERE run_id IS NOT NULL
    GROUP BY ROLLUP (table_name)
)
SELECT
    t.table_name,
    last_run_id,
    count(lineage.table_name) AS row_count,
    count(*) FILTER (run_id = last_run_id) AS loaded_row_count,
    row_count - count(run_id) AS unstamped_rows,
    row_count = loaded_row_count AS counts_match,
    coalesce(last_run_id <> (SELECT last_run_id FROM last_runs WHERE table_name IS NULL), true)
        AS is_stale
FROM (SELECT DISTINCT table_name FROM {{raw_columns}}) t
LEFT JOIN last_runs USING (table_name)
LEFT JOIN lineage USING (table_name)
GROUP BY t.table_name, last_run_id
