WITH faults AS MATERIALIZED {{conform_schema}},
bad AS MATERIALIZED (
    SELECT delivery_date, line_no, line_text
    FROM {{extract_records}} r
    SEMI JOIN faults f
        ON f.delivery_date = r.delivery_date
        AND f.file_name = r.file_name
        AND (f.line_no = r.line_no OR f.fault LIKE '%column')
    WHERE entity = 'transaction'
)
SELECT
    delivery_date, line_no, 'loaded' AS disposition,
    t.* EXCLUDE (delivery_date, file_name, line_no)
FROM {{delivered_transactions}} t ANTI JOIN bad USING (delivery_date, line_no)
UNION ALL BY NAME
SELECT *, 'quarantined' AS disposition FROM bad
