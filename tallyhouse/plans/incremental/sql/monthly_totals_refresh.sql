SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    bu_nsid,
    transaction_type,
    foreign_currency,
    count(*) AS line_count,
    coalesce(sum(foreign_amount), 0)::DECIMAL(28, 2) AS foreign_total
FROM {{transactionline_upsert}} JOIN {{transaction_merge}} USING (transaction_nsid)
GROUP BY ALL
