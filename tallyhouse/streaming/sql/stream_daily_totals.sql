SELECT
    transaction_line_last_modified_date::DATE AS change_day,
    foreign_currency,
    count(*) AS line_rows,
    count(*) FILTER (foreign_amount < 0) AS credit_rows,
    coalesce(sum(foreign_amount), 0)::DECIMAL(28, 2) AS foreign_total
FROM {{line_versions}}
WHERE transaction_line_last_modified_date IS NOT NULL
GROUP BY ALL
