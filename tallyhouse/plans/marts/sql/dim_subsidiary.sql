SELECT
    * EXCLUDE (run_id, ingestion_timestamp, source_file_name),
    bu_code IS NOT NULL AND bu_nsid = min(bu_nsid) OVER (PARTITION BY bu_code) AS is_code_lead
FROM (
    SELECT DISTINCT ON (bu_nsid) *
    FROM {{stg_subsidiary}}
    WHERE bu_nsid IS NOT NULL
    ORDER BY ALL DESC
)
