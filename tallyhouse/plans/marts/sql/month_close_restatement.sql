-- The fact is rebuilt for every month, once as of its close and once as of today.
WITH views AS (
    SELECT DISTINCT
        date_trunc('month', transaction_date)::DATE AS month_start,
        is_closed,
        if(is_closed, month_start + INTERVAL '1 month 5 days', 'infinity') AS cutoff
    FROM raw_transaction, (VALUES (true), (false)) sides(is_closed)
),
headers AS (
    SELECT *
    FROM views v JOIN {{stg_transaction}} h
        ON coalesce(transaction_last_modified_date < cutoff, true)
    WHERE NOT EXISTS (
        FROM raw_deleted_records d
        WHERE d.transaction_nsid = h.transaction_nsid AND coalesce(deleted_date < v.cutoff, true)
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, is_closed, transaction_nsid
        ORDER BY transaction_last_modified_date DESC, bu_nsid DESC, customer_nsid DESC,
            transaction_type DESC, transaction_status DESC, transaction_number DESC,
            transaction_date DESC, expected_delivery_date DESC
    )
),
lines AS (
    SELECT *
    FROM views JOIN {{line_versions}}
        ON coalesce(transaction_line_last_modified_date < cutoff, true)
    WHERE transaction_line_nsid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, is_closed, transaction_nsid, transaction_line_nsid
        ORDER BY transaction_line_last_modified_date DESC, item_nsid DESC, quantity DESC,
            foreign_amount DESC, foreign_currency DESC, bu_rate DESC
    )
),
revenue AS (
    SELECT
        h.month_start, bu_nsid, transaction_nsid, transaction_line_nsid, is_closed,
        try_cast(round(foreign_amount::DECIMAL(38, 2) * bu_rate, 2) AS DECIMAL(18, 2)) AS amount_bu,
        try_cast(round(amount_bu::DECIMAL(38, 2) * usd_rate, 2) AS DECIMAL(18, 2)) AS usd
    FROM headers h
    JOIN lines USING (month_start, is_closed, transaction_nsid)
    JOIN {{dim_subsidiary}} USING (bu_nsid)
    JOIN {{fx_monthly_rates}} r ON currency = bu_currency AND r.month_start = h.month_start
    WHERE h.month_start = date_trunc('month', transaction_date)
        AND lower(transaction_type) IN ('invoice', 'credit note')
),
matched AS (
    SELECT
        month_start, bu_nsid, transaction_nsid, transaction_line_nsid,
        max(usd) FILTER (is_closed) AS was, max(usd) FILTER (NOT is_closed) AS is_now
    FROM revenue
    WHERE usd IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    bu_nsid,
    coalesce(sum(was), 0)::DECIMAL(28, 2) AS closed_usd,
    coalesce(sum(is_now) FILTER (was IS NULL), 0)::DECIMAL(28, 2) AS added_usd,
    coalesce(sum(was) FILTER (is_now IS NULL), 0)::DECIMAL(28, 2) AS removed_usd,
    coalesce(sum(is_now::DECIMAL(28, 2) - was), 0)::DECIMAL(28, 2) AS changed_usd,
    coalesce(sum(is_now), 0)::DECIMAL(28, 2) AS current_usd
FROM matched
GROUP BY ALL
