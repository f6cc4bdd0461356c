WITH latest AS MATERIALIZED {{transactionline_upsert}},
outcomes AS (
    SELECT
        if(transaction_nsid IS NULL OR transaction_line_nsid IS NULL, 'null_key', 'superseded')
            AS outcome,
        foreign_currency, foreign_amount, NULL AS amount_usd
    FROM (FROM {{line_versions}} EXCEPT ALL FROM latest)
    UNION ALL
    SELECT
        CASE
            WHEN transaction_nsid IN (SELECT transaction_nsid FROM raw_deleted_records) THEN 'deleted'
            ELSE 'no_header'
        END,
        foreign_currency, foreign_amount, NULL
    FROM latest ANTI JOIN {{transaction_merge}} USING (transaction_nsid)
    UNION ALL
    SELECT
        CASE
            WHEN coalesce(lower(transaction_type), '') NOT IN ('invoice', 'credit note')
                THEN 'not_revenue'
            WHEN amount_bu IS NULL THEN 'no_bu_amount'
            WHEN bu_currency IS NULL THEN 'no_bu_currency'
            WHEN transaction_date IS NULL THEN 'no_date'
            WHEN amount_usd IS NULL THEN 'unconverted'
            ELSE 'reported'
        END,
        foreign_currency, foreign_amount, amount_usd
    FROM {{sales_fact}}
)
SELECT
    outcome,
    foreign_currency,
    count(*) AS line_rows,
    coalesce(sum(foreign_amount), 0)::DECIMAL(28, 2) AS foreign_total,
    coalesce(sum(amount_usd) FILTER (outcome = 'reported'), 0)::DECIMAL(28, 2) AS revenue_usd
FROM outcomes
GROUP BY ALL
